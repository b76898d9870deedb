"""Lenient and strict cleaning of raw polls, and the filters shared by all jobs.

Lenient cleaning keeps any row with a timestamp, a pool and a price, because the risk models look for price
anomalies. Strict cleaning keeps only plausible prices, for production training and the live feed.
"""

import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from spotgauge.functions.numeric import clip, finite_or_null, is_finite
from spotgauge.keys import MARKET, POOL_DAY
from spotgauge.operators.skew import LookupTable

MAX_SPOT_PRICE = 10.0
MAX_PRICE_RATIO = 10.0
VALID = "valid"


def is_train() -> Column:
    return col("split") == "train"


def is_test() -> Column:
    return col("split") == "test"


def has_pool() -> Column:
    return (
        col("region").isNotNull()
        & col("instance_type").isNotNull()
        & col("az").isNotNull()
    )


def spot_in_range() -> Column:
    return (col("spot_price") > 0) & (col("spot_price") < MAX_SPOT_PRICE)


def with_date(polls: DataFrame) -> DataFrame:
    return polls.withColumn("date", col("ts").cast("date"))


def standardize(polls: DataFrame) -> DataFrame:
    """Lenient cleaning: drop rows without a timestamp, pool or finite spot price; add `price_ratio` and `discount`."""
    spot = col("spot_price")
    ondemand = col("ondemand_price")
    # A zero on-demand price with a nonzero spot price gives a ratio of +/- infinity, which is clipped below.
    ratio = when(ondemand != 0, spot / ondemand).when(
        (ondemand == 0) & (spot != 0), spot * math.inf
    )
    return (
        polls.where(col("ts").isNotNull() & has_pool() & is_finite(spot))
        .withColumn("ondemand_price", finite_or_null(ondemand))
        .withColumn("price_ratio", clip(ratio, 0, MAX_PRICE_RATIO))
        .withColumn("discount", clip(1 - col("price_ratio"), 0, 1))
    )


def filter_valid(polls: DataFrame) -> DataFrame:
    """Strict cleaning: keep complete rows with plausible prices; add `pool_id`, `price_ratio` and `discount`."""
    ondemand = col("ondemand_price")
    is_valid = (
        col("ts").isNotNull()
        & has_pool()
        & spot_in_range()
        & (ondemand > 0)
        & (ondemand < math.inf)
    )
    return with_ratio_and_discount(
        polls.where(is_valid).withColumn(
            "pool_id", concat_ws("_", "instance_type", "az")
        )
    )


def with_ratio_and_discount(valid_prices: DataFrame) -> DataFrame:
    """Add `price_ratio` and `discount` to rows whose prices are known to be positive and finite."""
    ratio = least(try_divide("spot_price", "ondemand_price"), lit(MAX_PRICE_RATIO))
    discount = greatest(1 - col("price_ratio"), lit(0.0))
    return valid_prices.withColumn("price_ratio", ratio).withColumn(
        "discount", discount
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by `msg_id`. Redelivered messages are exact copies, so any one can be kept."""
    return messages.dropDuplicates(["msg_id"])


def clean_messages(feed: DataFrame) -> DataFrame:
    """Apply `filter_valid` to the live feed (batch or streaming) and deduplicate redelivered messages."""
    return deduplicate_messages(filter_valid(feed.drop("note")))


def verdict() -> Column:
    """Return the name of the first strict validation rule that a poll fails, or `VALID`."""
    return (
        when(col("ts").isNull(), "no_time")
        .when(finite_or_null("spot_price").isNull(), "no_spot")
        .when(finite_or_null("ondemand_price").isNull(), "no_ondemand")
        .when(~spot_in_range(), "spot_range")
        .when(col("ondemand_price") <= 0, "ondemand_range")
        .when(~has_pool(), "no_pool")
        .otherwise(VALID)
    )


def quality_audit(polls: DataFrame) -> DataFrame:
    """Count rows by region, split and verdict, with each verdict's share of its region and split."""
    counts = polls.groupBy("region", "split", verdict().alias("verdict")).agg(
        count("*").alias("row_count")
    )
    total = F.sum("row_count").over(Window.partitionBy("region", "split"))
    return counts.withColumn("share", col("row_count") / total)


def filter_by_watchlist(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep only prices for markets on at least one fleet's watchlist."""
    return LookupTable.of(watchlist.select(*MARKET).distinct(), MARKET).attach(
        prices, "left_semi", reused=True
    )


def drop_leaked_test_rows(prices: DataFrame) -> DataFrame:
    """Drop test rows whose pool also has training rows on the same date."""
    dated = with_date(prices)
    pool_days = dated.groupBy(*POOL_DAY).agg(
        (bool_or(is_train()) & bool_or(is_test())).alias("shared_date")
    )
    flagged = LookupTable.of(pool_days.where("shared_date"), POOL_DAY).attach(
        dated, "left", reused=True
    )
    return flagged.where(col("shared_date").isNull() | ~is_test()).select(
        *prices.columns
    )


@dataclass(frozen=True)
class Scope:
    """Filters that restrict a job to a subset of the archive. An unset field matches everything."""

    region: str | None = None
    instance_type: str | None = None
    az: str | None = None

    def select(self, df: DataFrame) -> DataFrame:
        for name, value in asdict(self).items():
            if value is not None:
                df = df.where(col(name) == value)
        return df
