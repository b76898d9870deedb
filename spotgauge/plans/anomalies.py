"""Per-pool anomaly risk queries: control charts, outlier scores and savings estimates."""

from pyspark.sql import DataFrame, SparkSession

from spotgauge.keys import POOL, POOL_DAY
from spotgauge.learning.outliers import score_normality
from spotgauge.operators import anomaly
from spotgauge.operators.deliveries import pivot_logged_scores
from spotgauge.operators.histogram import daily_histogram
from spotgauge.plans.inputs import load_standard_polls
from spotgauge.sources.scratch import materialize
from spotgauge.sources.tables import MEMBER_SCORES


def _build_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.control_chart(load_standard_polls(spark, data_dir))


def control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each test poll with its pool's training mean and three-sigma control limits."""
    metric_cols = ("z_score", "ucl", "lcl", "beyond_limits", "stat_anomaly_score")
    return _build_control_chart(spark, data_dir).select(
        "obs_id", *POOL, "ts", "price_ratio", *metric_cols
    )


def control_chart_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-score and severity of each pool's first 5,000 test polls, for charting."""
    return anomaly.chart_preview(_build_control_chart(spark, data_dir))


def robust_anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier detector's five features, scaled by each pool's median and interquartile range."""
    return anomaly.scaled_outlier_inputs(_build_control_chart(spark, data_dir))


def isolation_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test poll with its pool's isolation forest and flag the most anomalous 10%."""
    ranked_df = anomaly.rank_outliers(
        materialize(score_normality(_build_control_chart(spark, data_dir)))
    )
    return ranked_df.select(
        "obs_id", *POOL, "normality", "ml_anomaly", "ml_anomaly_score"
    )


def daily_anomaly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pool's daily risk from limit breaches, the deployed detector's logged score and z-score magnitude."""
    normality_scores = pivot_logged_scores(
        MEMBER_SCORES.load(spark, data_dir), "normality"
    )
    return anomaly.daily_anomaly_risk(
        _build_control_chart(spark, data_dir).join(normality_scores, "obs_id")
    )


def daily_anomaly_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each pool's daily anomaly risk as normal, moderate (above 40) or high (above 70), for charting."""
    severity = anomaly.DAY_SEVERITY.label("avg_risk").alias("severity")
    return daily_anomaly_risk(spark, data_dir).select(*POOL_DAY, "avg_risk", severity)


def anomaly_risk_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each pool's daily anomaly risk with 30 equal-width bins."""
    return daily_histogram(daily_anomaly_risk(spark, data_dir), POOL, "avg_risk")


def spot_savings_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pool's days per anomaly risk band and estimate the savings from using spot on low-risk days."""
    return anomaly.savings_estimate(daily_anomaly_risk(spark, data_dir))
