"""Queries for capacity events, the resulting time off spot, and zone switching."""

from pyspark.sql import DataFrame, SparkSession

from spotgauge.keys import POOL
from spotgauge.operators import capacity, switching
from spotgauge.operators.capacity import flag_history, stored_flags
from spotgauge.operators.cleaning import filter_by_watchlist
from spotgauge.plans.inputs import load_valid_polls
from spotgauge.sources.scratch import materialize
from spotgauge.sources.tables import WATCHLIST


def capacity_event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag polls that indicate a capacity shortage by ratio spike, absolute threshold or per-pool percentile."""
    flag_cols = (
        "is_spike",
        "is_absolute_high",
        "is_ratio_high",
        "is_price_high",
        "is_discount_low",
        "is_event",
    )
    return flag_history(load_valid_polls(spark, data_dir)).select(
        "obs_id", *POOL, "ts", "price_ratio", *flag_cols
    )


def capacity_event_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each pool's events into episodes, each with the end time of its off-spot hold period."""
    return capacity.episodes(flag_history(load_valid_polls(spark, data_dir)))


def safe_return_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first poll at which it is safe to return to spot after each episode."""
    return capacity.safe_returns(
        stored_flags(flag_history(load_valid_polls(spark, data_dir)))
    )


def spot_usage_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pool's simulated percentage of time on spot with the 85-92% target."""
    return capacity.spot_usage(
        stored_flags(flag_history(load_valid_polls(spark, data_dir)))
    )


def pool_switch_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest alternative zone per pool and date, and flag the switching thresholds its savings meet."""
    return switching.switch_candidates(load_valid_polls(spark, data_dir))


def hourly_zone_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly zone price snapshots for watchlist markets, flagging zones blocked by a capacity event."""
    return switching.hourly_offers(
        filter_by_watchlist(
            load_valid_polls(spark, data_dir), WATCHLIST.load(spark, data_dir)
        )
    )


def pool_switching_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate switches between zones and on-demand instances over each watchlist market's history."""
    return switching.switching_plan(hourly_zone_offers(spark, data_dir))


def switching_plan_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist market's simulated plan cost versus on-demand, and its share of time on spot."""
    offers_df = materialize(hourly_zone_offers(spark, data_dir))
    return switching.plan_costs(offers_df, switching.switching_plan(offers_df))
