"""Streaming job that emits one final regional risk score per market and day, when the day closes the next morning.

Messages are buffered and deduplicated in one-day tumbling windows. The watermark lags the latest poll time by the
grace period. When it passes the end of a window, Spark emits that day's messages once and evicts them, so the state
store holds only the open days.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, when, window

from spotgauge.functions.clock import MICROS_PER_DAY, epoch_micros, add_hours
from spotgauge.jobs import monitor
from spotgauge.keys import POOL, POOL_SCHEMA
from spotgauge.operators import regional, zones
from spotgauge.operators.cleaning import (
    filter_valid,
    deduplicate_messages,
    standardize,
    with_date,
)
from spotgauge.operators.skew import LookupTable
from spotgauge.sources.store import Store, Table, get_distinct_dates
from spotgauge.sources.tables import SPOT_PRICES, STRESS_EVENTS, Paths
from spotgauge.streaming.feed import FeedJob

GRACE_HOURS = 6
BEFORE_POLL = "received_before_poll"
PAST_DEADLINE = "received_past_deadline"
DAY_CLOSED = "day_already_closed"

_MESSAGE_COLUMNS = (
    "msg_id",
    "received_at",
    "ts",
    *POOL,
    "spot_price",
    "ondemand_price",
    "discount",
)
# The watermark starts at the Unix epoch and drops older rows, so event times are offset to count from before year 1.
_EPOCH_ORDINAL = dt.date(1970, 1, 1).toordinal()


def _late_reason() -> Column:
    """Return the reason a message is not on time, or null if it is."""
    deadline = add_hours(col("ts").cast("date").cast("timestamp_ntz"), 24 + GRACE_HOURS)
    received = col("received_at")
    return when(received < col("ts"), BEFORE_POLL).when(
        received.isNull() | (received >= deadline), PAST_DEADLINE
    )


class ClosedDayRisk(FeedJob):
    """Logs each market's final regional risk and any alert for a date once that date has closed.

    A date's deadline is 06:00 the next day. A valid message is on time if it was received between its poll time and
    the deadline for its poll date. A date closes when any on-time message has a poll time at or after its deadline.
    It is then scored from its own messages only, using the calendar and the archive baselines from the first start.

    Files must arrive in order of receipt. Messages that are not on time do not affect scores and are quarantined by
    receipt date, as are messages delivered or redelivered for a date that has already been logged.
    """

    LOG, ALERTS = monitor.LOG, monitor.ALERTS
    QUARANTINE = Table(
        "quarantine",
        f"msg_id bigint, received_at timestamp_ntz, ts timestamp_ntz, {POOL_SCHEMA}, spot_price double, "
        "ondemand_price double, reason string, date date",
        keys=("msg_id",),
    )

    def __init__(
        self, spark: SparkSession, output: str, price_paths: Paths, event_paths: Paths
    ):
        super().__init__(spark, output)
        archive_df = standardize(SPOT_PRICES.read(spark, price_paths))
        self._baselines = LookupTable.saved(
            spark, f"{output}/baselines", POOL, lambda: zones.zone_baselines(archive_df)
        )
        self._calendar = regional.build_boost_calendar(
            STRESS_EVENTS.read(spark, event_paths)
        )

    def transform(self, messages_df: DataFrame) -> DataFrame:
        valid_df = filter_valid(messages_df).select(*_MESSAGE_COLUMNS)
        closed_df = (
            valid_df.where(_late_reason().isNull())
            .withColumn(
                "event_time",
                timestamp_micros(epoch_micros("ts") + _EPOCH_ORDINAL * MICROS_PER_DAY),
            )
            .withWatermark("event_time", f"{GRACE_HOURS} hours")
            .groupBy(window("event_time", "1 day"), *_MESSAGE_COLUMNS)
            .count()
        )
        return closed_df.select(*_MESSAGE_COLUMNS, lit(True).alias("closes")).union(
            valid_df.select("*", lit(False))
        )

    def save(self, batch_df: DataFrame, store: Store) -> None:
        last_closed_date = lit(max(map(str, store.dates(self.LOG)), default=None)).cast(
            "date"
        )
        reason = coalesce(
            _late_reason(), when(col("ts").cast("date") <= last_closed_date, DAY_CLOSED)
        )
        incoming_df = batch_df.where("NOT closes").withColumns(
            {"reason": reason, "date": _receipt_date()}
        )
        store.upsert(
            self.QUARANTINE,
            deduplicate_messages(incoming_df.where("reason IS NOT NULL")),
        )

        closed_df = with_date(batch_df.where("closes")).withColumnRenamed(
            "msg_id", "obs_id"
        )
        if dates := get_distinct_dates(closed_df):
            monitor.score_and_log_dates(
                store, closed_df, dates, self._baselines, self._calendar
            )

    def result(self) -> DataFrame:
        return self.store().read(self.LOG)


def _receipt_date() -> Column:
    return coalesce("received_at", "ts").cast("date")
