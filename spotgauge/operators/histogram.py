"""Equal-width histograms of daily metrics, used by the distribution charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    least,
    lit,
    posexplode,
    when,
)

from spotgauge.functions.bands import TOLERANCE

# If a group's values span less than this, the bins cover a range of width 1 around them.
_MIN_RANGE = 1e-6


def daily_histogram(
    daily_metrics: DataFrame, keys: Sequence[str], column: str, bins: int = 30
) -> DataFrame:
    """Return `bins` rows per group, including empty bins. Bins are left-closed, and the last is also right-closed."""
    group_window = Window.partitionBy(*keys)
    value = col(column)
    min_value = F.min(value).over(group_window)
    value_range = F.max(value).over(group_window) - min_value
    bin_columns = {
        "low": when(value_range < _MIN_RANGE, min_value - 0.5).otherwise(min_value),
        "width": when(value_range < _MIN_RANGE, 1.0).otherwise(value_range) / bins,
    }
    low = col("low")
    width = col("width")
    bin_index = col("position")
    bin_counts = (
        daily_metrics.where(value.isNotNull())
        .withColumns(bin_columns)
        .withColumn(
            "position", least(floor((value - low + TOLERANCE) / width), lit(bins - 1))
        )
        .groupBy(*keys, "low", "width")
        .agg(
            array(*(count_if(bin_index == index) for index in range(bins))).alias(
                "tally"
            )
        )
    )
    return bin_counts.select(
        "*", posexplode("tally").alias("position", "day_count")
    ).select(
        *keys,
        (bin_index + 1).alias("bin"),
        (low + bin_index * width).alias("bin_low"),
        (low + (bin_index + 1) * width).alias("bin_high"),
        "day_count",
    )
