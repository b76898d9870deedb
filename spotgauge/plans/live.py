"""Queries that run the streaming jobs to completion on a replay of the recorded feed."""

from pyspark.sql import DataFrame, SparkSession

from spotgauge.operators.skew import shuffle_partitions
from spotgauge.plans import capacity_events
from spotgauge.sources.scratch import materialize, create_scratch_folder
from spotgauge.sources.tables import PRICE_FEED, SPOT_PRICES, STRESS_EVENTS, InputTable
from spotgauge.streaming.alarms import CapacityEpisodes, ControlBreaches
from spotgauge.streaming.closed_days import ClosedDayRisk
from spotgauge.streaming.feed import Feed, FeedJob
from spotgauge.streaming.prices import (
    DailyPoolPrices,
    FeedIngest,
    LatestPoolPrice,
    ProductionFeatures,
)
from spotgauge.streaming.regional import DailyRegionalRisk, RiskAlerts
from spotgauge.streaming.switching import SwitchingMoves, append_end_marker


def _replay_feed(
    job_type: type[FeedJob], spark: SparkSession, data_dir: str, *inputs: InputTable
) -> DataFrame:
    feed = Feed.replay(spark, PRICE_FEED.path_in(data_dir))
    return _run_stream_job(
        feed, job_type, spark, *(table.path_in(data_dir) for table in inputs)
    )


def _run_stream_job(
    feed: Feed, job_type: type[FeedJob], spark: SparkSession, *inputs: str
) -> DataFrame:
    job = job_type(spark, create_scratch_folder(spark, "stream"), *inputs)
    # Size the state partition count to the recorded feed: Spark never coalesces them and each costs a commit per batch.
    return job.catch_up(feed, min(feed.files_per_batch, shuffle_partitions(spark)))


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every valid feed message exactly once and return the stored rows."""
    return _replay_feed(FeedIngest, spark, data_dir)


def stream_daily_pool_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed into daily price statistics per pool, including late-arriving messages."""
    return _replay_feed(DailyPoolPrices, spark, data_dir)


def stream_latest_pool_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feed price for each pool."""
    return _replay_feed(LatestPoolPrice, spark, data_dir)


def stream_production_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's features for each pool's latest feed price."""
    return _replay_feed(ProductionFeatures, spark, data_dir)


def stream_control_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed prices whose ratio is at least two standard deviations from their pool's training mean."""
    return _replay_feed(ControlBreaches, spark, data_dir, SPOT_PRICES)


def stream_capacity_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect episodes of very high price ratio for each pool in the feed."""
    return _replay_feed(CapacityEpisodes, spark, data_dir)


def stream_daily_regional_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's daily regional risk from the feed, using baselines from the archive."""
    return _replay_feed(DailyRegionalRisk, spark, data_dir, SPOT_PRICES, STRESS_EVENTS)


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active alerts: one per market and date whose live regional risk exceeds 40."""
    return _replay_feed(RiskAlerts, spark, data_dir, SPOT_PRICES, STRESS_EVENTS)


def stream_closed_day_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's final regional risk for every closed daily window, using only on-time messages."""
    feed = Feed.of(PRICE_FEED.load(spark, data_dir), ["received_at", "msg_id"])
    return _run_stream_job(
        feed,
        ClosedDayRisk,
        spark,
        SPOT_PRICES.path_in(data_dir),
        STRESS_EVENTS.path_in(data_dir),
    )


def stream_switching_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's switches between zones and on-demand, decided as its hourly offers arrive."""
    offers_df = materialize(capacity_events.hourly_zone_offers(spark, data_dir))
    return _run_stream_job(
        Feed.of(append_end_marker(offers_df), ["decision_ts", "az"]),
        SwitchingMoves,
        spark,
    )
