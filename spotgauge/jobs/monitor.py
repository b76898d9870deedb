"""Daily risk monitoring: score each market using only that day's prices, log the score and raise alerts."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spotgauge.functions.bands import above
from spotgauge.keys import MARKET_DAY, MARKET_SCHEMA, POOL
from spotgauge.operators import regional, zones
from spotgauge.operators.calendar import EventCalendar
from spotgauge.operators.cleaning import is_test, is_train, standardize, with_date
from spotgauge.operators.skew import LookupTable
from spotgauge.sources.scratch import scratch_scope
from spotgauge.sources.store import Store, Table, get_distinct_dates
from spotgauge.sources.tables import SPOT_PRICES, STRESS_EVENTS, Paths, fingerprint

LOG = Table(
    "risk_log",
    f"{MARKET_SCHEMA}, date date, time_count bigint, risk_score double, alert boolean",
)
ALERTS = Table("alerts", f"{MARKET_SCHEMA}, date date, risk_score double")


@scratch_scope()
def run(
    spark: SparkSession,
    prices: Paths,
    events: Paths,
    output: str,
    date: dt.date | None = None,
) -> DataFrame:
    """Score the given date, or all test dates not yet logged, and return the risk log.

    The log and alerts are committed atomically, so an interrupted or repeated run never drops or duplicates a date.
    Training baselines are persisted and recomputed only when a file containing training rows changes.
    """
    store = Store(spark, output)
    archive = SPOT_PRICES.read(spark, prices)
    observations = standardize(archive)
    test_rows = with_date(observations.where(is_test()))
    dates = (
        [date]
        if date
        else sorted(set(get_distinct_dates(test_rows)) - set(store.dates(LOG)))
    )
    if dates:
        # The range filter enables file skipping. Pass dates as strings, since PySpark cannot convert year-1 outliers.
        date_literals = [lit(str(day)).cast("date") for day in dates]
        pending_rows = test_rows.where(
            col("date").between(date_literals[0], date_literals[-1])
            & col("date").isin(date_literals)
        )
        baselines_path = f"{output}/baselines/{fingerprint(archive.where(is_train()))}"
        baselines = LookupTable.saved(
            spark, baselines_path, POOL, lambda: zones.zone_baselines(observations)
        )
        score_and_log_dates(
            store,
            pending_rows,
            dates,
            baselines,
            regional.build_boost_calendar(STRESS_EVENTS.read(spark, events)),
        )
        store.commit()
    return store.read(LOG)


def score_and_log_dates(
    store: Store,
    observations: DataFrame,
    dates: list[dt.date],
    baselines: LookupTable,
    calendar: EventCalendar,
) -> None:
    """Score each date using only its own `observations`, and write the scores and alerts to the store."""
    scores = regional.score_timestamps(
        zones.align(observations, baselines, keys=MARKET_DAY).signals(), calendar
    )
    daily_scores = regional.summarize_daily_scores(scores).withColumnRenamed(
        "regional_risk", "risk_score"
    )
    store.replace(
        LOG,
        daily_scores.withColumn("alert", above("risk_score", regional.ALERT_RISK)),
        dates,
    )
    store.replace(ALERTS, store.read(LOG, dates).where("alert"), dates)
