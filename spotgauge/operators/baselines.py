"""Per-pool baseline statistics against which later prices are compared."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, percentile_approx

from spotgauge.functions.numeric import steady_mean, stable_std
from spotgauge.keys import POOL
from spotgauge.operators.cleaning import is_train
from spotgauge.operators.percentiles import describe, named_percentiles, summarize
from spotgauge.operators.skew import Sample

MIN_CONTEXT_ROWS = 100

# The percentiles computed by `pool_context`.
CONTEXT_PERCENTILES = {
    "price_ratio": named_percentiles("ratio", (50, 70, 75, 80, 85, 90, 92, 95)),
    "spot_price": named_percentiles("price", (50, 75, 85, 90, 93, 95)),
    "discount": named_percentiles("discount", (5, 8, 10, 25, 50)),
}
CONTEXT_STATISTICS = (
    *CONTEXT_PERCENTILES["price_ratio"],
    "ratio_mean",
    "ratio_std",
    *CONTEXT_PERCENTILES["spot_price"],
    "price_mean",
    "price_std",
    *CONTEXT_PERCENTILES["discount"],
    "discount_mean",
)

# The medians and the percentiles that the event and safe-return rules use.
_SKETCHED_PERCENTILES = {
    "price_ratio": named_percentiles("ratio", (50, 70, 92)),
    "spot_price": named_percentiles("price", (50, 75, 93)),
    "discount": named_percentiles("discount", (8, 50)),
}
_RANK_ACCURACY = 1000


def mean_and_std(column: str, prefix: str) -> list[Column]:
    return [
        steady_mean(column).alias(f"{prefix}_mean"),
        stable_std(column).alias(f"{prefix}_std"),
    ]


def pool_context(valid_prices: DataFrame, sample: Sample | None = None) -> DataFrame:
    """Compute the 24 ratio, price and discount statistics for each pool with at least `MIN_CONTEXT_ROWS` rows."""
    stats = describe(
        valid_prices,
        POOL,
        CONTEXT_PERCENTILES,
        count("*").alias("row_count"),
        *mean_and_std("price_ratio", "ratio"),
        *mean_and_std("spot_price", "price"),
        steady_mean("discount").alias("discount_mean"),
        sample=sample,
    )
    return stats.where(col("row_count") >= MIN_CONTEXT_ROWS).select(
        *POOL, "row_count", *CONTEXT_STATISTICS
    )


def sketch_pool_context(valid_prices: DataFrame) -> DataFrame:
    """Approximate the main `pool_context` percentiles in a single pass, with a rank error of at most 0.1 percent."""
    approx_percentile = partial(percentile_approx, accuracy=_RANK_ACCURACY)
    stats = summarize(
        valid_prices,
        POOL,
        _SKETCHED_PERCENTILES,
        approx_percentile,
        count("*").alias("row_count"),
    )
    return stats.where(col("row_count") >= MIN_CONTEXT_ROWS)


def discount_baseline(prices: DataFrame, sample: Sample | None = None) -> DataFrame:
    """Compute discount statistics for each pool over the training period."""
    percentiles = {
        "discount": {"discount_median": 0.5, **named_percentiles("discount", (5, 95))}
    }
    aggregates = [count("*").alias("row_count"), *mean_and_std("discount", "discount")]
    training_sample = sample and sample.where(is_train())
    return describe(
        prices.where(is_train()), POOL, percentiles, *aggregates, sample=training_sample
    )


def ratio_baseline(prices: DataFrame) -> DataFrame:
    """Compute price ratio statistics for each pool over the training period."""
    aggregates = [
        count("price_ratio").alias("ratio_count"),
        *mean_and_std("price_ratio", "ratio"),
    ]
    return describe(
        prices.where(is_train()),
        POOL,
        {"price_ratio": {"ratio_median": 0.5}},
        *aggregates,
    )
