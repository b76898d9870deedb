"""Per-pool feature scaling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

from spotgauge.functions.numeric import rescale, steady_mean, stable_std
from spotgauge.keys import POOL
from spotgauge.operators.percentiles import describe, named_percentiles
from spotgauge.operators.skew import LookupTable


def standard_scale(
    df: DataFrame, features: Sequence[str], fit_condition: Column
) -> DataFrame:
    """Standardize features by each pool's mean and population standard deviation.

    The statistics are fitted on rows matching `fit_condition`. Pools with no matching rows are dropped.
    """
    moments = {f"{name}_mean": steady_mean(name) for name in features}
    moments |= {f"{name}_std": stable_std(name, population=True) for name in features}
    scalers = (
        df.where(fit_condition)
        .groupBy(*POOL)
        .agg(*(expr.alias(name) for name, expr in moments.items()))
    )
    scaled = {name: rescale(name, f"{name}_mean", f"{name}_std") for name in features}
    return LookupTable.of(scalers, POOL).attach(df).withColumns(scaled).drop(*moments)


def fit_robust_scaler(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each pool's feature medians (`centers`) and interquartile ranges (`spreads`)."""
    quartiles = describe(
        df, POOL, {name: named_percentiles(name, (25, 50, 75)) for name in features}
    )
    medians = array(*(f"{name}_p50" for name in features))
    iqrs = array(*(col(f"{name}_p75") - col(f"{name}_p25") for name in features))
    return quartiles.select(*POOL, medians.alias("centers"), iqrs.alias("spreads"))


def robust_scale(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Scale features by each pool's median and interquartile range, which are robust to outliers."""
    scaled = {
        name: rescale(name, col("centers")[i], col("spreads")[i])
        for i, name in enumerate(features)
    }
    return (
        LookupTable.of(fit_robust_scaler(df, features), POOL)
        .attach(df)
        .withColumns(scaled)
        .select(*df.columns)
    )
