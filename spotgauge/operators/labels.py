"""The classifier's target: whether capacity stress followed a poll."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lead,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from spotgauge.functions.bands import above
from spotgauge.functions.numeric import clip, flag, percent_change
from spotgauge.keys import POLL_ORDER, POOL_SPLIT
from spotgauge.operators.series import Series

# Number of polls in a label's look-ahead window.
HORIZON = 24

# A poll is labelled as stressed if any of these thresholds is exceeded within the horizon.
STRESS_THRESHOLDS = {
    "future_price_change": 1.0,
    "future_volatility": 0.015,
    "discount_compression": 0.02,
}


def add_labels(series: Series, sliced_prices: DataFrame) -> DataFrame:
    """Add the measures in `STRESS_THRESHOLDS` and `risk_label`, which is null if fewer than `HORIZON` polls follow.

    The series needs `HORIZON` rows of context on both sides. Its first `HORIZON` polls are warm-up rows, whose prices
    are excluded from every look-ahead window.
    """
    window = series.window()
    future_window = window.rowsBetween(1, HORIZON)
    measures = {
        "future_price_change": percent_change(
            F.max("settled_price").over(future_window), "spot_price"
        ),
        "future_volatility": try_divide(
            stddev_samp("settled_price").over(future_window), "spot_price"
        ),
        "discount_compression": clip(
            col("discount") - lead("discount", HORIZON).over(window), 0
        ),
        "has_future": lead("ts", HORIZON).over(window).isNotNull(),
    }
    stress_flag = greatest(
        *(flag(above(name, threshold)) for name, threshold in STRESS_THRESHOLDS.items())
    )
    return (
        sliced_prices.withColumn(
            "settled_price",
            when(row_number().over(window) > HORIZON, col("spot_price")),
        )
        .withColumns(measures)
        .withColumn("risk_label", when(col("has_future"), stress_flag))
        .drop("settled_price", "has_future")
    )


def with_labels(prices: DataFrame) -> DataFrame:
    """Return all polls with the columns added by `add_labels`."""
    series = Series.plan(prices, POOL_SPLIT, POLL_ORDER, before=HORIZON, after=HORIZON)
    return series.own(add_labels(series, series.spread(prices)))


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep the rows with a non-null label."""
    return df.where(col("risk_label").isNotNull())


def class_balance(df: DataFrame) -> DataFrame:
    """Compute the row count, share and balanced class weight of each class per pool and split."""
    class_counts = (
        filter_labelled(df)
        .groupBy(*POOL_SPLIT, "risk_label")
        .agg(count("*").alias("row_count"))
    )
    window = Window.partitionBy(*POOL_SPLIT)
    size = col("row_count")
    total = F.sum("row_count").over(window)
    return class_counts.withColumns(
        {
            "share": size / total,
            "class_weight": total / (count("*").over(window) * size),
        }
    )
