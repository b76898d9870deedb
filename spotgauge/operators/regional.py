"""Regional capacity risk: a score from 0 to 100 measuring correlated capacity stress across a market's zones."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    least,
    lit,
    when,
)

from spotgauge.concurrency import run_concurrently
from spotgauge.functions.bands import Bands, above, label_at
from spotgauge.functions.numeric import sum_columns, clip
from spotgauge.keys import MARKET, MARKET_DAY, MARKET_SCHEMA
from spotgauge.operators.calendar import NEAR_EVENT_DAYS, EventCalendar
from spotgauge.operators.cleaning import with_date
from spotgauge.operators.zones import align_test_period

CATEGORIES = ("Low", "Moderate", "High", "Critical", "Extreme")
EVENT_BOOST = 10
ALERT_RISK = 40

_DAILY_SIGNALS = (
    "sync_stress",
    "compression_agree",
    "volatility_cohere",
    "price_sync",
    "avg_compression",
)
_SIGNALS = (
    "stressed_az_count",
    "sync_stress",
    "compression_agree",
    "avg_compression",
    "volatility_cohere",
    "price_sync",
    "deviation_cohere",
)
DAILY_RISK_SCHEMA = (
    f"{MARKET_SCHEMA}, date date, regional_risk double, risk_category string, "
    f"{', '.join(f'{name} double' for name in _DAILY_SIGNALS)}, stressed_azs double, event_flag int"
)


def risk_component(name: str) -> Column:
    """Return a risk formula component on a scale of 0 to 100: either a raw signal or a value derived from one."""
    derived = {
        "absolute_compression": lambda: 10 * clip("avg_compression", 0, 10),
        "volatility_instability": lambda: 100 - col("volatility_cohere"),
        "price_divergence": lambda: 100 - col("price_sync"),
    }
    return derived[name]() if name in derived else col(name)


@dataclass(frozen=True)
class RiskFormula:
    """Component weights and the bin edges between the five `CATEGORIES`."""

    version: str
    weights: Mapping[str, float]
    edges: tuple[float, float, float, float]

    def score(self) -> Column:
        base_score = sum_columns(
            weight * risk_component(name) for name, weight in self.weights.items()
        )
        return least(base_score + EVENT_BOOST * col("event_flag"), lit(100.0))

    def category(self, score: str) -> Column:
        """Map a score to its category. Bands are right-closed, and a score of 0 maps to null."""
        return when(
            above(score, 0),
            Bands(self.edges, CATEGORIES, right_closed=True).label(score),
        )

    @property
    def day_bands(self) -> Bands:
        """The bands used to count days in reports. Unlike in `category`, these are left-closed."""
        return Bands(self.edges[:3], ("low", "moderate", "high", "critical"))


CURRENT_FORMULA = RiskFormula(
    "v2.1",
    {
        "sync_stress": 0.35,
        "compression_agree": 0.25,
        "absolute_compression": 0.15,
        "volatility_instability": 0.10,
        "price_divergence": 0.10,
        "deviation_cohere": 0.05,
    },
    edges=(20, 40, 60, 80),
)

# In the legacy formula, stable but synchronised zones increased the risk score. It is kept for comparison.
LEGACY_FORMULA = RiskFormula(
    "v2.0",
    {
        "sync_stress": 0.25,
        "compression_agree": 0.20,
        "price_sync": 0.15,
        "volatility_cohere": 0.15,
        "deviation_cohere": 0.15,
        "absolute_compression": 0.10,
    },
    edges=(30, 50, 70, 85),
)


def build_boost_calendar(events: DataFrame) -> EventCalendar:
    """Build an event calendar indexed only over the `NEAR_EVENT_DAYS` range that the event boost uses."""
    return EventCalendar(events, NEAR_EVENT_DAYS)


def score_timestamps(signals: DataFrame, calendar: EventCalendar) -> DataFrame:
    """Compute the risk score and category for each row of `AlignedZones.signals`, keeping the input signals."""
    return (
        calendar.with_proximity(
            signals.select(*MARKET, "ts", *_SIGNALS), spread_by="ts"
        )
        .drop("days_to_event")
        .withColumn("regional_risk_score", CURRENT_FORMULA.score())
        .withColumn("risk_category", CURRENT_FORMULA.category("regional_risk_score"))
    )


def score_test_period(prices: DataFrame, events: DataFrame) -> DataFrame:
    """Run `score_timestamps` on the archive's test split."""
    steps = (
        lambda: align_test_period(prices).signals(),
        lambda: build_boost_calendar(events),
    )
    return score_timestamps(*run_concurrently(prices.sparkSession, *steps))


def legacy_scores(scores: DataFrame) -> DataFrame:
    """Rescore the same timestamps with `LEGACY_FORMULA`."""
    rescored = scores.select(
        *MARKET, "ts", LEGACY_FORMULA.score().alias("legacy_score")
    )
    return rescored.withColumn(
        "legacy_category", LEGACY_FORMULA.category("legacy_score")
    )


def count_by_category() -> Column:
    """Aggregate to an array with the number of timestamps in each of the `CATEGORIES`."""
    return array(*(count_if(col("risk_category") == name) for name in CATEGORIES))


def daily_risk(scores: DataFrame) -> DataFrame:
    """Compute daily means per market. The category is the day's mode (lowest on a tie), not that of its mean score."""
    category_counts = count_by_category()
    mode_index = (
        array_position(category_counts, array_max(category_counts)).cast("int") - 1
    )
    return (
        with_date(scores)
        .groupBy(*MARKET_DAY)
        .agg(
            avg("regional_risk_score").alias("regional_risk"),
            label_at(CATEGORIES, mode_index).alias("risk_category"),
            *(avg(name).alias(name) for name in _DAILY_SIGNALS),
            avg("stressed_az_count").alias("stressed_azs"),
            F.max("event_flag").alias("event_flag"),
        )
    )


def summarize_daily_scores(scores: DataFrame) -> DataFrame:
    """Compute monitoring metrics per market and date: timestamp count, mean score and maximum score."""
    return (
        with_date(scores)
        .groupBy(*MARKET_DAY)
        .agg(
            count("*").alias("time_count"),
            avg("regional_risk_score").alias("regional_risk"),
            F.max("regional_risk_score").alias("max_risk"),
        )
    )
