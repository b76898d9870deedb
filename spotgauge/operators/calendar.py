"""Proximity of polls to calendar events that are known to strain capacity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    explode,
    least,
    lit,
    sequence,
    transform,
    when,
)

from spotgauge.functions.clock import MICROS_PER_DAY, epoch_micros, period_index
from spotgauge.functions.numeric import flag
from spotgauge.operators.skew import LookupTable

NEAR_EVENT_DAYS = 3
MAX_EVENT_DAYS = 999


class EventCalendar:
    """An event lookup table keyed by day, so that a poll's nearest event can be found with an equi-join.

    Each day within `horizon_days` of an event stores its only candidates for the nearest event:
    the last event before that day, all events on it, and the first event after it.
    """

    def __init__(self, events: DataFrame, horizon_days: int = MAX_EVENT_DAYS):
        self._horizon_days = horizon_days
        event_times = events.where(col("event_date").isNotNull()).select(
            epoch_micros("event_date").alias("at")
        )
        event_days = event_times.groupBy(
            period_index("at", MICROS_PER_DAY).alias("event_day")
        ).agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            collect_set("at").alias("times"),
        )
        day_offset = col("days_later")
        candidates_by_day = (
            event_days.withColumn(
                "days_later", explode(sequence(lit(-horizon_days), lit(horizon_days)))
            )
            .groupBy((col("event_day") + day_offset).alias("_day"))
            .agg(
                F.max(when(day_offset > 0, col("last"))).alias("_previous"),
                F.min(when(day_offset < 0, col("first"))).alias("_next"),
                F.max(when(day_offset == 0, col("times"))).alias("_same_day"),
            )
        )
        self._days = LookupTable.of(candidates_by_day, ["_day"])

    def with_proximity(self, df: DataFrame, spread_by: str = "obs_id") -> DataFrame:
        """Add `days_to_event`, capped at the horizon, and `event_flag` to a DataFrame with a `ts` column."""
        poll_time = col("_now")
        keyed = df.withColumn("_now", epoch_micros("ts")).withColumn(
            "_day", period_index(poll_time, MICROS_PER_DAY)
        )
        same_day_distance = array_min(
            transform("_same_day", lambda event_time: F.abs(event_time - poll_time))
        )
        distance = least(
            poll_time - col("_previous"), col("_next") - poll_time, same_day_distance
        )
        return (
            self._days.attach(keyed, "left", spread_by)
            .withColumn("_distance", distance)
            .select(
                *df.columns,
                least(
                    col("_distance") / MICROS_PER_DAY, lit(float(self._horizon_days))
                ).alias("days_to_event"),
                flag(col("_distance") <= NEAR_EVENT_DAYS * MICROS_PER_DAY).alias(
                    "event_flag"
                ),
            )
        )
