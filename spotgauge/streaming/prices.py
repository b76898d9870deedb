"""Streaming jobs that ingest the price feed and maintain its price aggregates and features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from spotgauge.keys import POOL, POOL_DAY, POOL_SCHEMA
from spotgauge.operators import features
from spotgauge.operators.cleaning import (
    VALID,
    filter_valid,
    deduplicate_messages,
    clean_messages,
    verdict,
    with_date,
)
from spotgauge.operators.profiling import daily_actuals
from spotgauge.sources.scratch import materialize
from spotgauge.sources.store import Store, Table
from spotgauge.sources.tables import PRICE_FEED
from spotgauge.streaming.feed import FeedJob

_PRICE_SCHEMA = (
    "spot_price double, ondemand_price double, price_ratio double, discount double"
)


class FeedIngest(FeedJob):
    """Stores every valid message exactly once and quarantines invalid messages with their rejection reason."""

    MESSAGES = Table(
        "messages",
        f"msg_id bigint, received_at timestamp_ntz, ts timestamp_ntz, {POOL_SCHEMA}, pool_id string, {_PRICE_SCHEMA}",
    )
    QUARANTINE = Table("quarantine", f"{PRICE_FEED.schema}, reason string")

    def transform(self, messages: DataFrame) -> DataFrame:
        # Notes are long and only needed for quarantined rows, so null them out on valid rows before the shuffle.
        note = when(col("reason") != VALID, col("note"))
        return deduplicate_messages(
            messages.withColumn("reason", verdict()).withColumn("note", note)
        )

    def save(self, batch: DataFrame, store: Store) -> None:
        store.append(self.MESSAGES, filter_valid(batch))
        store.append(self.QUARANTINE, batch.where(col("reason") != VALID))

    def result(self) -> DataFrame:
        return self.store().read(self.MESSAGES)


class DailyPoolPrices(FeedJob):
    """Maintains daily price aggregates per pool. A late message updates the row for its poll date."""

    output_mode = "update"
    DAYS = Table(
        "daily_prices",
        f"{POOL_SCHEMA}, date date, message_count bigint, actual_ratio double, actual_spot double, on_demand double, "
        "min_spot double, max_spot double",
        POOL_DAY,
    )

    def transform(self, messages: DataFrame) -> DataFrame:
        min_max_aggs = [
            F.min("spot_price").alias("min_spot"),
            F.max("spot_price").alias("max_spot"),
        ]
        by_pool_day = with_date(clean_messages(messages)).groupBy(*POOL_DAY)
        return by_pool_day.agg(
            count("*").alias("message_count"), *daily_actuals(), *min_max_aggs
        )

    def save(self, batch: DataFrame, store: Store) -> None:
        store.upsert(self.DAYS, batch)

    def result(self) -> DataFrame:
        return self.store().read(self.DAYS)


class LatestPoolPrice(FeedJob):
    """Maintains the latest price per pool by poll timestamp, breaking ties by the latest `received_at`."""

    output_mode = "update"
    LATEST = Table(
        "latest_prices",
        f"{POOL_SCHEMA}, msg_id bigint, ts timestamp_ntz, {_PRICE_SCHEMA}",
        POOL,
    )

    def transform(self, messages: DataFrame) -> DataFrame:
        # max() is unaffected by redeliveries, so the state is one row per pool and needs no set of seen message ids.
        message = struct(
            "ts",
            "received_at",
            "msg_id",
            "spot_price",
            "ondemand_price",
            "price_ratio",
            "discount",
        )
        return (
            filter_valid(messages)
            .groupBy(*POOL)
            .agg(F.max(message).alias("newest"))
            .select(*POOL, "newest.*")
        )

    def save(self, batch: DataFrame, store: Store) -> None:
        store.upsert(self.LATEST, batch)

    def result(self) -> DataFrame:
        return self.store().read(self.LATEST)


class ProductionFeatures(FeedJob):
    """Maintains the production model's features for each pool's latest poll.

    The only state is a window of each pool's latest 25 messages. An evicted message can never re-enter the window,
    so a redelivery is either a duplicate within it or too old to affect the features.
    """

    RECENT = Table(
        "recent_polls",
        f"{POOL_SCHEMA}, msg_id bigint, ts timestamp_ntz, spot_price double, discount double",
        POOL,
    )
    FEATURES = Table(
        "features",
        f"{POOL_SCHEMA}, msg_id bigint, ts timestamp_ntz, spot_price double, hour int, day_of_week int, "
        + ", ".join(f"{name} double" for name in features.PRODUCTION_HISTORY_FEATURES),
        POOL,
    )

    def transform(self, messages: DataFrame) -> DataFrame:
        return filter_valid(messages).select(*self.RECENT.columns)

    def save(self, batch: DataFrame, store: Store) -> None:
        existing = store.read(self.RECENT).join(
            batch.select(*POOL).distinct(), list(POOL), "left_semi"
        )
        candidates = existing.unionByName(batch).distinct()
        recent = materialize(
            features.get_latest_polls(
                candidates, features.PRODUCTION_HISTORY + 1, "msg_id"
            )
        )
        store.upsert(self.RECENT, recent)
        store.upsert(
            self.FEATURES, features.latest_production_features(recent, "msg_id")
        )

    def result(self) -> DataFrame:
        return self.store().read(self.FEATURES)
