"""Streaming jobs that monitor individual pools for price anomalies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgauge.functions.bands import at_least
from spotgauge.keys import POOL, POOL_DAY, POOL_SCHEMA
from spotgauge.operators import anomaly, capacity
from spotgauge.operators.cleaning import (
    filter_valid,
    deduplicate_messages,
    standardize,
    clean_messages,
)
from spotgauge.operators.skew import LookupTable
from spotgauge.sources.store import Store, Table
from spotgauge.sources.tables import SPOT_PRICES, Paths
from spotgauge.streaming.feed import FeedJob


class ControlBreaches(FeedJob):
    """Stores live prices that are at least two standard deviations from their pool's training mean.

    Control limits are computed from the archive when the job first starts and reused on restart.
    """

    BREACHES = Table(
        "breaches",
        f"msg_id bigint, {POOL_SCHEMA}, ts timestamp_ntz, price_ratio double, z_score double, beyond_limits int, "
        "stat_anomaly_score double",
    )

    def __init__(self, spark: SparkSession, output: str, price_paths: Paths):
        super().__init__(spark, output)
        archive_df = standardize(SPOT_PRICES.read(spark, price_paths))
        self._limits = LookupTable.saved(
            spark, f"{output}/limits", POOL, lambda: anomaly.control_limits(archive_df)
        )

    def transform(self, messages_df: DataFrame) -> DataFrame:
        return clean_messages(messages_df).select("msg_id", *POOL, "ts", "price_ratio")

    def save(self, batch_df: DataFrame, store: Store) -> None:
        scored_df = anomaly.against_limits(batch_df, self._limits, row_id="msg_id")
        store.append(
            self.BREACHES,
            scored_df.where(F.abs("z_score") >= anomaly.WARNING_DEVIATIONS),
        )

    def result(self) -> DataFrame:
        return self.store().read(self.BREACHES)


class CapacityEpisodes(FeedJob):
    """Tracks episodes of very high price ratio.

    The stream upserts bursts, which can only grow. Bursts are merged into episodes at read time, so a late event
    that connects two episodes requires no retraction.
    """

    output_mode = "update"
    BURSTS = Table(
        "bursts",
        f"{POOL_SCHEMA}, date date, period bigint, start_ts timestamp_ntz, last_ts timestamp_ntz, event_rows bigint, "
        "peak_ratio double",
        (*POOL_DAY, "period"),
    )

    def transform(self, messages_df: DataFrame) -> DataFrame:
        events_df = filter_valid(messages_df).where(
            at_least("price_ratio", capacity.EVENT_RULES.ratio_absolute_high)
        )
        return capacity.event_bursts(deduplicate_messages(events_df.drop("note")))

    def save(self, batch_df: DataFrame, store: Store) -> None:
        store.upsert(self.BURSTS, batch_df)

    def result(self) -> DataFrame:
        return capacity.join_bursts(self.store().read(self.BURSTS))
