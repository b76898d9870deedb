"""Regional capacity risk queries: zone alignment, cross-zone signals, scoring, reports and decisions."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spotgauge.jobs import monitor, regional_risk
from spotgauge.keys import MARKET
from spotgauge.operators import decisions, regional, regional_reports, zones
from spotgauge.operators.calendar import EventCalendar
from spotgauge.operators.cleaning import is_test
from spotgauge.operators.deliveries import get_latest_external_risk
from spotgauge.operators.histogram import daily_histogram
from spotgauge.operators.policy import backtest_policy
from spotgauge.plans.inputs import load_standard_polls, load_valid_polls
from spotgauge.sources.scratch import create_scratch_folder
from spotgauge.sources.sinks import replacing_output
from spotgauge.sources.tables import OUTSIDE_RISK, SPOT_PRICES, STRESS_EVENTS


def _align_test_polls(spark: SparkSession, data_dir: str) -> zones.AlignedZones:
    return zones.align_test_period(load_standard_polls(spark, data_dir))


def _compute_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional.score_test_period(
        load_standard_polls(spark, data_dir), STRESS_EVENTS.load(spark, data_dir)
    )


def _compute_daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional.daily_risk(_compute_scores(spark, data_dir))


def regional_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cross-zone job end to end, writing each market's daily regional risk and report."""
    prices_path = SPOT_PRICES.path_in(data_dir)
    events_path = STRESS_EVENTS.path_in(data_dir)
    return regional_risk.run(
        spark, prices_path, events_path, create_scratch_folder(spark, "regional")
    )


def daily_risk_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily monitor log for all test dates, scoring each date from only its own prices."""
    prices_path = SPOT_PRICES.path_in(data_dir)
    events_path = STRESS_EVENTS.path_in(data_dir)
    return monitor.run(
        spark, prices_path, events_path, create_scratch_folder(spark, "monitor")
    )


def risk_lookup_by_date(
    spark: SparkSession, data_dir: str, date: dt.date = dt.date(2025, 1, 15)
) -> DataFrame:
    """Publish the daily scores, then look up each market's risk and recommendation for `date`."""
    output_dir = create_scratch_folder(spark, "regional")
    with replacing_output(spark, output_dir) as writer:
        writer.daily_table(_compute_daily_risk(spark, data_dir))
    return regional_risk.lookup(spark, output_dir, date)


def align_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each market's zones by timestamp, forward-filling short gaps and dropping incomplete timestamps."""
    return _align_test_polls(spark, data_dir).rows.select(
        *MARKET, "ts", "az", "discount", "spot_price"
    )


def cross_zone_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many zones are stressed or deviate from their baseline, per market and aligned timestamp."""
    signal_cols = (
        "zone_count",
        "stressed_az_count",
        "sync_stress",
        "avg_deviation",
        "max_deviation",
        "deviation_cohere",
    )
    return (
        _align_test_polls(spark, data_dir).levels().select(*MARKET, "ts", *signal_cols)
    )


def cross_zone_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discount dispersion across zones, per market and aligned timestamp."""
    return (
        _align_test_polls(spark, data_dir)
        .levels()
        .select(*MARKET, "ts", "discount_std", "discount_range", "price_sync")
    )


def cross_zone_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discount volatility and its coherence across zones, per market and aligned timestamp."""
    signal_cols = (
        "avg_volatility",
        "max_volatility",
        "volatility_std",
        "volatility_cohere",
    )
    return (
        _align_test_polls(spark, data_dir).signals().select(*MARKET, "ts", *signal_cols)
    )


def cross_zone_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's discount compression over the last 24 aligned timestamps and the share of zones affected."""
    signal_cols = ("avg_compression", "max_compression", "compression_agree")
    return (
        _align_test_polls(spark, data_dir).signals().select(*MARKET, "ts", *signal_cols)
    )


def event_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between each poll and the nearest calendar event, flagging polls within three days."""
    polls_df = (
        SPOT_PRICES.load(spark, data_dir)
        .where(col("ts").isNotNull())
        .select("obs_id", "ts")
    )
    return EventCalendar(STRESS_EVENTS.load(spark, data_dir)).with_proximity(polls_df)


def regional_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regional risk score, category and components per market and aligned timestamp."""
    return _compute_scores(spark, data_dir)


def regional_risk_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each aligned timestamp with the legacy formula, in which stability increases the risk."""
    return regional.legacy_scores(_compute_scores(spark, data_dir))


def regional_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, max, median and 95th percentile of each market's per-timestamp risk scores."""
    return regional_reports.score_summary(_compute_scores(spark, data_dir))


def regional_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each market's daily risk statistics, day counts per band, signal averages and readiness."""
    return regional_reports.risk_report(_compute_daily_risk(spark, data_dir))


def risk_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aligned timestamps per market and risk category."""
    return regional_reports.category_counts(_compute_scores(spark, data_dir))


def risk_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current and legacy formulas on the same data for each market."""
    return regional_reports.compare_formulas(_compute_scores(spark, data_dir))


def risk_component_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each component's contribution, in points, to the mean risk score per market."""
    return regional_reports.component_contributions(_compute_scores(spark, data_dir))


def risk_component_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each market's daily risk with stress, compression and coherence."""
    return regional_reports.component_correlations(_compute_daily_risk(spark, data_dir))


def daily_risk_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each market's daily regional risk with 30 equal-width bins."""
    return daily_histogram(
        _compute_daily_risk(spark, data_dir), MARKET, "regional_risk"
    )


def daily_risk_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchasing action and confidence for each market and date."""
    return decisions.daily_decisions(_compute_daily_risk(spark, data_dir))


def latest_risk_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's latest daily risk, its staleness and the recommended action."""
    return decisions.latest_decisions(_compute_daily_risk(spark, data_dir))


def regional_alert_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate an external model's pool-level alerts against market-level regional risk."""
    return decisions.validate_alerts(
        get_latest_external_risk(OUTSIDE_RISK.load(spark, data_dir)),
        _compute_daily_risk(spark, data_dir),
    )


def regional_policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest purchasing based on the previous day's regional risk, reporting savings and stressed spot days per pool."""
    return backtest_policy(
        load_valid_polls(spark, data_dir).where(is_test()),
        regional.daily_risk(_compute_scores(spark, data_dir)),
    )
