"""Deduplicate upstream model outputs to one valid value per key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by

from spotgauge.functions.numeric import is_finite
from spotgauge.keys import POOL
from spotgauge.operators.cleaning import has_pool
from spotgauge.operators.skew import task_count


def pivot_logged_scores(member_scores: DataFrame, *columns: str) -> DataFrame:
    """Return one row per poll for which all of `columns` were logged as finite numbers.

    The partition count is based on the row count, and a join to the polls preserves that partitioning. The rows are
    narrow, so sizing partitions by bytes would give each join task millions of rows.
    """
    scores = member_scores.select("obs_id", *columns)
    for name in columns:
        scores = scores.where(is_finite(name))
    num_partitions = task_count(scores.sparkSession, member_scores.count())
    return scores.repartition(num_partitions, "obs_id").dropDuplicates(["obs_id"])


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the most recently issued finite `predicted_ratio` per pool and date."""
    return _get_latest_issued(
        forecasts, "forecast_id", "forecast_date", "predicted_ratio"
    )


def get_latest_external_risk(reports: DataFrame) -> DataFrame:
    """Return the most recently issued finite `anomaly_risk` per pool and date."""
    return _get_latest_issued(reports, "report_id", "risk_date", "anomaly_risk")


def _get_latest_issued(
    df: DataFrame, order_column: str, date_column: str, value_column: str
) -> DataFrame:
    valid_rows = df.where(
        has_pool() & col(date_column).isNotNull() & is_finite(value_column)
    )
    return valid_rows.groupBy(*POOL, col(date_column).alias("date")).agg(
        max_by(value_column, order_column).alias(value_column)
    )
