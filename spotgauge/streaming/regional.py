"""Streaming jobs that maintain daily regional risk scores and alerts per market.

A late message shifts every later timestamp of its market one step along the time axis, so scores cannot be updated in
place. Each batch instead recomputes its markets from their earliest affected date, reading only the history needed for
that date's forward fills and lags. Only those markets' daily rows are written; an invalidated day is written as null.
"""

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    least,
    lit,
    pmod,
    when,
)

from spotgauge.concurrency import run_concurrently
from spotgauge.functions.bands import above
from spotgauge.functions.numeric import coalesce_zero
from spotgauge.keys import MARKET, MARKET_DAY, MARKET_SCHEMA, POOL, POOL_SCHEMA
from spotgauge.operators import regional, zones
from spotgauge.operators.cleaning import standardize, clean_messages, with_date
from spotgauge.operators.decisions import ACTION
from spotgauge.operators.skew import LookupTable
from spotgauge.sources.scratch import materialize
from spotgauge.sources.store import Store, Table, get_distinct_dates
from spotgauge.sources.tables import SPOT_PRICES, STRESS_EVENTS, Paths
from spotgauge.streaming.feed import FeedJob

_MARKET_BUCKETS = 256
# Initial lookback, in stored dates before a batch's earliest date. Few markets need more history.
_USUAL_CONTEXT_DATES = 16


def _market_bucket() -> Column:
    return pmod(F.hash(*MARKET), lit(_MARKET_BUCKETS))


class DailyRegionalRisk(FeedJob):
    """Maintains daily regional risk using the event calendar and the archive baselines saved on the first run."""

    POLLS = Table(
        "polls",
        f"msg_id bigint, {POOL_SCHEMA}, bucket int, date date, ts timestamp_ntz, spot_price double, discount double",
        sorted_by=("bucket",),
    )
    # The maximum distinct timestamp count for a date in any single batch: a lower bound on its time axis length.
    COVERAGE = Table(
        "coverage", f"{MARKET_SCHEMA}, date date, axis_times bigint", MARKET_DAY
    )
    SCORES = Table(
        "daily_risk",
        f"{MARKET_SCHEMA}, date date, time_count bigint, regional_risk double, max_risk double",
        MARKET_DAY,
    )

    def __init__(
        self, spark: SparkSession, output: str, price_paths: Paths, event_paths: Paths
    ):
        super().__init__(spark, output)
        archive = standardize(SPOT_PRICES.read(spark, price_paths))
        self._baselines = LookupTable.saved(
            spark, f"{output}/baselines", POOL, lambda: zones.zone_baselines(archive)
        )
        self._calendar = regional.build_boost_calendar(
            STRESS_EVENTS.read(spark, event_paths)
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return (
            with_date(clean_messages(messages))
            .withColumn("bucket", _market_bucket())
            .select(*self.POLLS.columns)
        )

    def result(self) -> DataFrame:
        return self.store().read(self.SCORES).where("regional_risk IS NOT NULL")

    def save(self, batch: DataFrame, store: Store) -> None:
        polls = self._baselines.attach(batch, "left_semi", spread_by="msg_id")
        batch_dates = get_distinct_dates(polls)
        if not batch_dates:
            return
        batch_coverage = polls.groupBy(*MARKET_DAY).agg(
            count_distinct("ts").alias("axis_times")
        )
        stored_coverage = store.read(self.COVERAGE, batch_dates).join(
            batch_coverage, list(MARKET_DAY), "left_semi"
        )
        coverage = (
            stored_coverage.union(batch_coverage)
            .groupBy(*MARKET_DAY)
            .agg(F.max("axis_times").alias("axis_times"))
        )
        run_concurrently(
            self.spark,
            lambda: store.append(self.POLLS, polls),
            lambda: store.upsert(self.COVERAGE, coverage),
        )

        date = col("date")
        revise_from = batch_dates[0]
        stored_dates = store.dates(self.POLLS)
        start_index = stored_dates.index(revise_from)
        lookback = _USUAL_CONTEXT_DATES
        while True:
            markets = LookupTable.of(
                self._affected_markets(
                    polls, store, stored_dates[max(0, start_index - lookback) :]
                ),
                MARKET,
            )
            if (
                lookback >= start_index
                or markets.facts.where("NOT has_context").isEmpty()
            ):
                break
            lookback *= _USUAL_CONTEXT_DATES
        recent_polls = self._polls_of(markets.facts, store)
        required_polls = markets.attach(recent_polls, spread_by="msg_id").where(
            date >= col("read_from")
        )
        scores = regional.score_timestamps(
            zones.align(required_polls, self._baselines, row_id="msg_id").signals(),
            self._calendar,
        )

        revised_dates = [day for day in stored_dates if day >= revise_from]
        existing_keys = store.read(self.SCORES, revised_dates).select(*MARKET_DAY)
        daily_scores = regional.summarize_daily_scores(scores).join(
            existing_keys, list(MARKET_DAY), "full"
        )
        self._revise(
            daily_scores.join(markets.hinted, list(MARKET)).where(
                date >= col("revise_from")
            ),
            revised_dates,
            store,
        )

    def _revise(
        self, daily_scores: DataFrame, dates: list[dt.date], store: Store
    ) -> None:
        """Upsert the recomputed `daily_scores`, all of which fall within `dates`."""
        store.upsert(self.SCORES, daily_scores)

    def _polls_of(self, markets: DataFrame, store: Store) -> DataFrame:
        """Read each bucket's polls from its own start date, so one late message does not rescan all markets."""
        buckets = markets.groupBy(_market_bucket().alias("bucket")).agg(
            F.min("read_from").alias("since")
        )
        dates = store.dates(self.POLLS)
        poll_dfs = [
            store.read(self.POLLS, [day for day in dates if day >= start_date]).where(
                f"bucket IN ({bucket_ids})"
            )
            for start_date, bucket_ids in buckets.groupBy("since")
            .agg(array_join(collect_list("bucket"), ","))
            .collect()
        ]
        return reduce(lambda left, right: left.union(right), poll_dfs)

    def _affected_markets(
        self, polls: DataFrame, store: Store, dates: list[dt.date]
    ) -> DataFrame:
        """For each market in the batch, return the first date to recompute and the earliest of `dates` to read.

        `has_context` is true when no history before `dates` can affect the result.
        """
        date = col("date")
        batch_markets = polls.groupBy(*MARKET).agg(F.min(date).alias("revise_from"))
        earlier_days = (
            store.read(self.COVERAGE, dates)
            .unionByName(store.read(self.SCORES, dates), allowMissingColumns=True)
            .join(batch_markets, list(MARKET))
            .where(date < col("revise_from"))
            .groupBy(*MARKET_DAY, "revise_from")
            .agg(
                F.max("axis_times").alias("axis_times"),
                F.max("time_count").alias("time_count"),
            )
        )
        market_window = Window.partitionBy(*MARKET)
        later_days_window = market_window.orderBy(date.desc()).rowsBetween(
            Window.unboundedPreceding, -1
        )

        # Lags look back over aligned timestamps, and the earliest may be forward-filled from earlier axis timestamps.
        later_aligned_count = coalesce_zero(F.sum("time_count").over(later_days_window))
        feeds_lags = (col("time_count") > 0) & (
            later_aligned_count < zones.COMPRESSION_STEPS
        )
        lags_from = coalesce(
            F.min(when(col("feeds_lags"), date)).over(market_window), "revise_from"
        )
        pre_lag_axis_count = F.sum(when(date < col("lags_from"), col("axis_times")))
        later_axis_count = coalesce_zero(pre_lag_axis_count.over(later_days_window))
        has_context = (F.sum("time_count") >= zones.COMPRESSION_STEPS) & (
            pre_lag_axis_count >= zones.MAX_FILL_STEPS
        )
        context = (
            earlier_days.withColumn("feeds_lags", feeds_lags)
            .withColumn("lags_from", lags_from)
            .withColumn("is_needed", later_axis_count < zones.MAX_FILL_STEPS)
            .where("is_needed")
            .groupBy(*MARKET)
            .agg(F.min(date).alias("read_from"), has_context.alias("has_context"))
        )
        markets_with_context = batch_markets.join(context, list(MARKET), "left").fillna(
            {"has_context": False}
        )
        return markets_with_context.withColumn(
            "read_from", least("read_from", "revise_from")
        )


class RiskAlerts(DailyRegionalRisk):
    """Also maintains one active alert per high-risk market and date, and clears it if the risk falls."""

    ALERTS = Table(
        "alerts",
        f"{MARKET_SCHEMA}, date date, regional_risk double, action string",
        MARKET_DAY,
    )

    def result(self) -> DataFrame:
        return self.store().read(self.ALERTS).where("action IS NOT NULL")

    def _revise(
        self, daily_scores: DataFrame, dates: list[dt.date], store: Store
    ) -> None:
        daily_scores = materialize(daily_scores)
        is_high_risk = above("regional_risk", regional.ALERT_RISK)
        super()._revise(daily_scores, dates, store)
        with_alerts = daily_scores.join(
            store.read(self.ALERTS, dates).drop("regional_risk"),
            list(MARKET_DAY),
            "left",
        )
        updates = with_alerts.where(is_high_risk | col("action").isNotNull())
        store.upsert(
            self.ALERTS,
            updates.withColumn(
                "action", when(is_high_risk, ACTION.label("regional_risk"))
            ),
        )
