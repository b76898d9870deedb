"""Null-safe arithmetic, and aggregates that are exact on constant data."""

import math
import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    signum,
    stddev_pop,
    stddev_samp,
    transform,
    try_divide,
    when,
    xxhash64,
)

ColumnOrName = Column | str

# A spread below this is floating-point noise, which dividing by it would only amplify.
NEGLIGIBLE_SPREAD = 1e-12
# Magnitude substituted for infinite feature values; the sign is preserved.
_INFINITY_REPLACEMENT = 999.0


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Check finiteness with comparisons that push down to Parquet. Excludes NaN, which Spark orders above infinity."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    return when(is_finite(value), as_column(value))


def coalesce_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def finite(value: Column) -> Column:
    """Replace infinities with a large signed constant, and NaN or null with zero, to keep model inputs finite."""
    value = value.cast("double")
    zero_filled = coalesce_zero(nanvl(value, lit(0.0)))
    return when(
        F.abs(value) == math.inf, signum(value) * _INFINITY_REPLACEMENT
    ).otherwise(zero_filled)


def replace_non_finite_elements(array: Column) -> Column:
    """Apply `finite` to each element of a null-free array, skipping the transform if its min and max are finite."""
    all_finite = (array_min(array) > -math.inf) & (array_max(array) < math.inf)
    return when(all_finite, array).otherwise(transform(array, finite))


def feature_vector(features: Sequence[str]) -> Column:
    return F.array(*(finite(col(name)) for name in features))


def with_feature_vector(
    df: DataFrame, output_col: str, features: Sequence[str]
) -> DataFrame:
    """Add the equivalent of `feature_vector` as `output_col`.

    Uses two steps because a single expression over dozens of features would generate a method too large to compile.
    """
    raw_vector = F.array(
        *(coalesce_zero(col(feature).cast("double")) for feature in features)
    )
    return df.withColumn(output_col, raw_vector).withColumn(
        output_col, replace_non_finite_elements(col(output_col))
    )


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def clip(value: ColumnOrName, low: float, high: float = math.inf) -> Column:
    """Clip a value to a range. Unlike `least` and `greatest`, this preserves nulls."""
    value = as_column(value)
    return when(
        value.isNotNull(), least(greatest(value, lit(float(low))), lit(float(high)))
    )


def sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns)


def array_sum(array: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to each element of an array of doubles and sum the results."""
    return aggregate(array, lit(0.0), lambda acc, x: acc + func(x))


def share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator`, or 0 if either is null or the denominator is zero."""
    return coalesce_zero(try_divide(numerator, denominator))


def percent_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percent change from `previous` to `current`, or null if `previous` is zero."""
    return (try_divide(current, previous) - 1) * 100


def divisor(spread: Column) -> Column:
    """Return a safe divisor for scaling: the spread, or 1 if it is negligible."""
    return when(spread < NEGLIGIBLE_SPREAD, 1.0).otherwise(spread)


def rescale(value: ColumnOrName, center: ColumnOrName, spread: ColumnOrName) -> Column:
    """Return `(value - center) / spread`, or just the centered value if the spread is negligible."""
    return (as_column(value) - as_column(center)) / divisor(as_column(spread))


def steady_mean(value: ColumnOrName) -> Column:
    """Return a mean aggregate that is exact for constant input, so a constant price always equals its mean."""
    return when(F.min(value) == F.max(value), F.min(value)).otherwise(avg(value))


def stable_std(value: ColumnOrName, population: bool = False) -> Column:
    """Return a stddev aggregate that is exactly 0 for constant input, however partial aggregates are merged."""
    stddev = stddev_pop(value) if population else stddev_samp(value)
    return when(stddev.isNotNull() & (F.min(value) == F.max(value)), 0.0).otherwise(
        stddev
    )


def unit_hash(*values: ColumnOrName) -> Column:
    """Hash the values to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    resolution = 1 << 52
    return pmod(xxhash64(*values), lit(resolution)) / float(resolution)
