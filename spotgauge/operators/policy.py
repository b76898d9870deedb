"""Backtest the policy of using spot instances whenever the previous day's regional risk was below a threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    when,
)

from spotgauge.functions.bands import at_least, is_below
from spotgauge.keys import MARKET, MARKET_DAY, POOL, POOL_DAY
from spotgauge.operators.capacity import EVENT_RULES
from spotgauge.operators.cleaning import with_date
from spotgauge.operators.decisions import ACTION

_HOURS_PER_DAY = 24


def backtest_policy(
    valid_polls: DataFrame,
    daily_risk: DataFrame,
    thresholds: Sequence[int] = ACTION.edges,
) -> DataFrame:
    """Compute the policy's cost versus on-demand and its exposure to capacity stress, per pool and threshold.

    A day is included if the pool has valid prices for it and its market has a `regional_risk` for the previous day.
    Its cost is based on its mean price. A day is stressed if its maximum price ratio reaches the absolute event
    threshold, and exposed if the policy also chose spot that day.
    """
    daily_costs = (
        with_date(valid_polls)
        .groupBy(*POOL_DAY)
        .agg(
            (_HOURS_PER_DAY * avg("spot_price")).alias("spot_cost"),
            (_HOURS_PER_DAY * avg("ondemand_price")).alias("list_cost"),
            at_least(F.max("price_ratio"), EVENT_RULES.ratio_absolute_high).alias(
                "is_stressed"
            ),
        )
    )
    previous_day_risk = daily_risk.select(
        *MARKET, date_add("date", 1).alias("date"), "regional_risk"
    )
    scenarios = daily_costs.join(previous_day_risk, list(MARKET_DAY)).withColumn(
        "threshold", explode(lit(list(thresholds)))
    )
    is_on_spot = is_below("regional_risk", col("threshold"))
    policy_cost = F.sum(when(is_on_spot, col("spot_cost")).otherwise(col("list_cost")))
    ondemand_cost = F.sum("list_cost")
    return scenarios.groupBy(*POOL, "threshold").agg(
        count("*").alias("day_count"),
        count_if(is_on_spot).alias("spot_days"),
        policy_cost.alias("policy_cost"),
        ondemand_cost.alias("ondemand_cost"),
        (100 * (1 - policy_cost / ondemand_cost)).alias("savings_pct"),
        count_if("is_stressed").alias("stressed_days"),
        count_if(col("is_stressed") & is_on_spot).alias("exposed_days"),
    )
