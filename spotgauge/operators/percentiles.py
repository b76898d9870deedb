"""Exact percentiles per group, for groups of any size.

Spark's `percentile` holds all distinct values of a group in one buffer. That is fastest for unskewed groups. Skewed
groups are ranked across tasks instead, and only the values at the requested ranks reach the final aggregation.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, percentile, when

from spotgauge.operators.series import ScanRange, Series, running_total
from spotgauge.operators.skew import SkewProfile, Sample, task_count
from spotgauge.sources.scratch import materialize

# Maps each measure column to {output column name: percentile as a fraction}.
Percentiles = Mapping[str, Mapping[str, float]]
PercentileAggregate = Callable[[str, list[float]], Column]


def named_percentiles(prefix: str, percents: Sequence[int]) -> dict[str, float]:
    return {f"{prefix}_p{percent:02d}": percent / 100 for percent in percents}


def describe(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Percentiles,
    *aggregates: Column,
    sample: Sample | None = None,
) -> DataFrame:
    """Return one row per group with `aggregates` and the linearly interpolated percentiles of the non-null values.

    The aggregates may reference only the measure columns. Passing a materialized `sample` of `df` saves a scan.
    """
    keys, skew_profile = list(keys), SkewProfile.of(df, keys, sample)
    unskewed_rows = (
        df
        if skew_profile.heavy is None
        else df.join(skew_profile.heavy, keys, "left_anti")
    )
    # Merging partial aggregation buffers costs as much as building them, so repartition unskewed groups by key first.
    repartitioned = unskewed_rows.repartition(
        task_count(df.sparkSession, skew_profile.total_rows), *keys
    )
    unskewed_stats = summarize(
        repartitioned, keys, percentiles, percentile, *aggregates
    )
    if skew_profile.heavy is None:
        return unskewed_stats
    skewed_rows = materialize(
        df.select(*keys, *percentiles).join(skew_profile.heavy, keys, "left_semi")
    )
    skewed_stats = (
        skewed_rows.groupBy(*keys)
        .agg(count("*"), *aggregates)
        .join(_percentiles_by_rank(skewed_rows, keys, percentiles), keys, "left")
    )
    return unskewed_stats.unionByName(skewed_stats.select(*unskewed_stats.columns))


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Percentiles,
    percentile_fn: PercentileAggregate,
    *aggregates: Column,
) -> DataFrame:
    """Like `describe`, but in a single aggregation using one of Spark's built-in percentile functions."""
    arrays = [
        percentile_fn(measure, list(outputs.values())).alias(measure)
        for measure, outputs in percentiles.items()
    ]
    columns = {
        name: col(measure)[index]
        for measure, outputs in percentiles.items()
        for index, name in enumerate(outputs)
    }
    return (
        df.groupBy(*keys)
        .agg(*aggregates, *arrays)
        .withColumns(columns)
        .drop(*percentiles)
    )


def _percentiles_by_rank(
    df: DataFrame, keys: list[str], percentiles: Percentiles
) -> DataFrame:
    values = df.unpivot(keys, list(percentiles), "measure", "value").where(
        col("value").isNotNull()
    )
    counts = materialize(
        values.groupBy(*keys, "measure", "value").agg(count("*").alias("copies"))
    )
    series = Series.plan(counts, [*keys, "measure"], ["value"])
    ranked = series.scan(
        series.place(counts),
        up_to=running_total("copies"),
        total=running_total("copies", ScanRange.ALL),
    )

    def interpolate_percentile(measure: str, fraction: float) -> Column:
        rank = when(col("measure") == measure, (col("total") - 1) * fraction)
        low = F.min(when(col("up_to") > floor(rank), col("value")))
        high = F.min(when(col("up_to") > ceil(rank), col("value")))
        return low + (high - low) * F.max(rank - floor(rank))

    percentile_columns = [
        interpolate_percentile(measure, fraction).alias(name)
        for measure, outputs in percentiles.items()
        for name, fraction in outputs.items()
    ]
    return ranked.groupBy(*keys).agg(*percentile_columns)
