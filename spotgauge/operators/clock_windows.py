"""Rolling statistics over time-based windows.

A sliding RANGE frame rescans the whole window for every row, which is quadratic in the polling rate, and it needs the
whole window in one task. These operators use cumulative aggregates instead, so their cost per poll is bounded at any
rate. Skewed pools are partitioned by time of day. If a partition is still too large, each poll is exploded into a few
timestamped markers, which a `Series` can split at any point.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    least,
    lit,
    pmod,
    rint,
    shiftright,
    sqrt,
    try_divide,
    when,
)

from spotgauge.functions.clock import MICROS_PER_HOUR, epoch_micros, period_index
from spotgauge.functions.numeric import sum_columns, clip, flag, coalesce_zero, share
from spotgauge.keys import POOL
from spotgauge.operators.series import ScanRange, Series, running_min, running_total
from spotgauge.operators.skew import PARTS, SkewProfile, LookupTable, Sample, task_count

# Prices are summed as integer multiples of 1e-12, so differences of cumulative sums have no rounding error.
_UNITS_PER_PRICE = 1e12
# Their squares overflow a long, and wide decimals are slow. Each price is therefore split into base-2^15 digits. The
# digits and their products are summed per position without carrying, which allows four billion polls per pool.
_DIGITS, _DIGIT_BITS = 3, 15
_TOTALS = tuple(f"total{position}" for position in range(_DIGITS))
_SQUARES = tuple(f"squares{position}" for position in range(2 * _DIGITS - 1))
_SUMS = ("count", *_TOTALS, *_SQUARES)
_POOL_PHASE_KEY = (*POOL, "phase")
_POLL_COLUMNS = ("obs_id", *POOL, "ts")

# With at most this many polls per window, a plain sliding frame is cheaper than markers. Both give the same result,
# so a sample is enough to choose between them.
_MAX_SLIDING_ROWS = 512

# Marker sort order for tied timestamps: a value enters before any window is read, and leaves after all have been read.
_ENTERS, _READS, _LEAVES = 0, 1, 2


def rolling_price_stats(
    valid_polls: DataFrame, window_hours: Sequence[int] = (24, 168)
) -> DataFrame:
    """Compute the rolling count, mean and standard deviation of the spot price for each length in `window_hours`.

    A window includes its end and excludes its start. Its sums are differences of the cumulative sums at those bounds.
    """
    spark = valid_polls.sparkSession
    units = _round_to_long(col("spot_price") * _UNITS_PER_PRICE)
    polls = valid_polls.select(
        *_POLL_COLUMNS, epoch_micros("ts").alias("now"), units.alias("units")
    )
    sample = Sample.draw(polls.select(*POOL, "now")).stored()
    pool_skew = SkewProfile.of(polls, POOL, sample)
    unskewed_polls = (
        polls
        if pool_skew.heavy is None
        else polls.join(pool_skew.heavy, list(POOL), "left_anti")
    )
    repartitioned = unskewed_polls.repartition(
        task_count(spark, pool_skew.total_rows), *POOL
    )
    stats = _with_stats_from_sums(
        repartitioned.withColumns(_summands(col("units"))),
        window_hours,
        partial(_rolling_sum, POOL, "now"),
    )
    if pool_skew.heavy is None:
        return stats

    with_phases = partial(
        _with_phases,
        heavy=pool_skew.heavy,
        period=math.gcd(*window_hours) * MICROS_PER_HOUR,
    )
    skewed_polls = with_phases(polls)
    phase_skew = SkewProfile.of(
        skewed_polls, _POOL_PHASE_KEY, sample.through(with_phases)
    )
    if phase_skew.heavy is not None:
        stats = stats.union(
            _rolling_stats_by_markers(
                polls.join(phase_skew.heavy, list(POOL), "left_semi"), window_hours
            )
        )
        skewed_polls = skewed_polls.join(phase_skew.heavy, list(POOL), "left_anti")
    return stats.union(
        _rolling_stats_by_phase(
            skewed_polls, window_hours, task_count(spark, phase_skew.total_rows)
        )
    )


def _round_to_long(units: Column) -> Column:
    return rint(units).cast("long")


def _split_digits(units: Column) -> list[Column]:
    """Split an integer into base-2^15 digits, least significant first."""
    *low_digits, high_digit = (
        shiftright(units, position * _DIGIT_BITS) for position in range(_DIGITS)
    )
    return [*(digit.bitwiseAND(2**_DIGIT_BITS - 1) for digit in low_digits), high_digit]


def _multiply_digits(left: Sequence[Column], right: Sequence[Column]) -> list[Column]:
    return [
        sum_columns(
            left[i] * right[position - i]
            for i in range(_DIGITS)
            if 0 <= position - i < _DIGITS
        )
        for position in range(len(_SQUARES))
    ]


def _digits_to_double(digits: Sequence[Column]) -> Column:
    """Combine digits into a double, most significant first so that terms cancel before any rounding."""
    return reduce(lambda acc, digit: acc * 2.0**_DIGIT_BITS + digit, reversed(digits))


def _summands(units: Column) -> dict[str, Column]:
    digits = _split_digits(units)
    return dict(
        zip(
            _SUMS, (flag(units.isNotNull()), *digits, *_multiply_digits(digits, digits))
        )
    )


def _rolling_sum(keys: Sequence[str], time: str, name: str, hours: int) -> Column:
    window_until = partial(
        Window.partitionBy(*keys).orderBy(time).rangeBetween, Window.unboundedPreceding
    )
    return coalesce_zero(F.sum(name).over(window_until(0))) - coalesce_zero(
        F.sum(name).over(window_until(-hours * MICROS_PER_HOUR))
    )


def _with_phases(polls: DataFrame, heavy: DataFrame, period: int) -> DataFrame:
    """Bucket the polls of `heavy` pools into `PARTS` cells per period. `phase` is the `cell`'s index in its period."""
    offset = pmod("now", lit(period))
    phase = floor(offset / period * col(PARTS))
    cell = col("now") - offset + phase
    return polls.join(heavy, list(POOL)).select(
        *polls.columns, phase.alias("phase"), cell.alias("cell")
    )


def _rolling_stats_by_phase(
    polls: DataFrame, window_hours: Sequence[int], num_partitions: int
) -> DataFrame:
    """Compute rolling statistics with the polls partitioned by pool and phase.

    Each window length is a multiple of the period, so a window starts and ends in its poll's phase. It contains only
    complete cells of the other phases, which can therefore be pre-aggregated.
    """
    cell_sums = polls.groupBy(*_POOL_PHASE_KEY, "cell").agg(
        *(F.sum(value).alias(name) for name, value in _summands(col("units")).items())
    )
    other_phase_sums = [
        (
            _rolling_sum(POOL, "cell", name, hours)
            - _rolling_sum(_POOL_PHASE_KEY, "cell", name, hours)
        ).alias(f"{name}_{hours}")
        for hours in window_hours
        for name in _SUMS
    ]
    other_phase_lookup = LookupTable.of(
        cell_sums.select(*POOL, "cell", *other_phase_sums), (*POOL, "cell")
    )
    df = other_phase_lookup.attach(
        polls.repartition(num_partitions, *_POOL_PHASE_KEY)
    ).withColumns(_summands(col("units")))
    same_phase_sum = partial(_rolling_sum, _POOL_PHASE_KEY, "now")
    return _with_stats_from_sums(
        df,
        window_hours,
        lambda name, hours: same_phase_sum(name, hours) + col(f"{name}_{hours}"),
    )


def _rolling_stats_by_markers(
    polls: DataFrame, window_hours: Sequence[int]
) -> DataFrame:
    lookback = col("back")
    lookback_hours = (0, *window_hours)
    markers = polls.withColumn("back", explode(lit([None, *lookback_hours]))).select(
        *_POLL_COLUMNS,
        "units",
        lookback,
        when(lookback.isNull(), _ENTERS).otherwise(_READS).alias("kind"),
        (col("now") - coalesce_zero(lookback) * MICROS_PER_HOUR).alias("at"),
    )
    series = Series.plan(markers, POOL, ("at", "kind", "obs_id"))
    summands = _summands(when(lookback.isNull(), col("units")))
    scanned = series.scan(
        series.place(markers),
        **{name: running_total(value) for name, value in summands.items()},
    )
    sums = [
        F.max(when(lookback == hours, col(name))).alias(f"{name}_{hours}")
        for hours in lookback_hours
        for name in _SUMS
    ]
    df = scanned.where(lookback.isNotNull()).groupBy(*_POLL_COLUMNS, "units").agg(*sums)
    return _with_stats_from_sums(
        df,
        window_hours,
        lambda name, hours: coalesce_zero(f"{name}_0")
        - coalesce_zero(f"{name}_{hours}"),
    )


def _with_stats_from_sums(
    df: DataFrame, window_hours: Sequence[int], window_sum: Callable[[str, int], Column]
) -> DataFrame:
    """Derive each poll's rolling statistics from `window_sum(name, hours)`, the rolling sum for a name in `_SUMS`."""
    count, *sums = (col(f"span_{name}") for name in _SUMS)
    totals, squares = sums[:_DIGITS], sums[_DIGITS:]
    mean = try_divide(_digits_to_double(totals), count)
    # Center near the mean while the sums are still exact, to avoid catastrophic cancellation in the variance.
    center = _split_digits(col("center"))
    offsets = [total - digit * count for total, digit in zip(totals, center)]
    corrections = _multiply_digits(
        center, [total + offset for total, offset in zip(totals, offsets)]
    )
    squared_offsets = _digits_to_double(
        [square - correction for square, correction in zip(squares, corrections)]
    )
    variance = try_divide(
        squared_offsets - share(F.pow(_digits_to_double(offsets), 2), count), count - 1
    )
    output_columns = []
    for hours in window_hours:
        stats = {
            f"rows_{hours}h": count,
            f"spot_mean_{hours}h": mean / _UNITS_PER_PRICE,
            f"spot_std_{hours}h": sqrt(clip("variance", 0)) / _UNITS_PER_PRICE,
        }
        df = (
            df.withColumns({f"span_{name}": window_sum(name, hours) for name in _SUMS})
            .withColumn("center", _round_to_long(coalesce_zero(mean)))
            .withColumn("variance", variance)
            .withColumns(stats)
        )
        output_columns += stats
    return df.select(*_POLL_COLUMNS, *output_columns)


def sample_polls(polls: DataFrame) -> Sample:
    """Materialize a sample for estimating each pool's poll count and distribution over time."""
    return Sample.draw(polls.select(*_POLL_COLUMNS)).stored()


def find_dense_pools(sample: Sample, hours: int) -> DataFrame:
    """Return the pools whose peak polling rate is too high for a sliding frame of length `hours`."""
    period_counts = sample.rows.groupBy(
        *POOL, period_index(epoch_micros("ts"), hours * MICROS_PER_HOUR)
    ).count()
    return (
        period_counts.where(col("count") > _MAX_SLIDING_ROWS * sample.fraction)
        .select(*POOL)
        .distinct()
    )


def sliding_min(column: str, hours: int) -> Column:
    """Compute the `recent_low` of `with_rolling_min` over a sliding frame, for pools not in `find_dense_pools`."""
    window = Window.partitionBy(*POOL).orderBy(epoch_micros("ts"))
    return F.min(column).over(window.rangeBetween(-hours * MICROS_PER_HOUR, 0))


def with_rolling_min(
    polls: DataFrame, column: str, hours: int, sample: Sample | None = None
) -> DataFrame:
    """Add `recent_low`, the pool's minimum of `column` over the `hours` up to each poll, both bounds inclusive."""
    window_micros = hours * MICROS_PER_HOUR
    sample = sample or sample_polls(polls)
    dense_pools = LookupTable.of(find_dense_pools(sample, hours), POOL)
    if dense_pools.is_empty:
        return polls.withColumn("recent_low", sliding_min(column, hours))

    def build_dense_markers(df: DataFrame) -> DataFrame:
        return _explode_window_markers(
            dense_pools.attach(df, "left_semi"), window_micros
        )

    sparse_mins = dense_pools.attach(polls, "left_anti").withColumn(
        "recent_low", sliding_min(column, hours)
    )
    dense_mins = _rolling_min_by_markers(
        build_dense_markers(polls), column, sample.through(build_dense_markers)
    )
    return sparse_mins.unionByName(dense_mins.select(*sparse_mins.columns)).select(
        *polls.columns, "recent_low"
    )


def _explode_window_markers(polls: DataFrame, window_micros: int) -> DataFrame:
    return (
        polls.withColumn("kind", explode(lit([_ENTERS, _READS, _LEAVES])))
        .withColumn(
            "at", epoch_micros("ts") + window_micros * flag(col("kind") == _LEAVES)
        )
        .withColumn("period", period_index("at", window_micros))
    )


def _rolling_min_by_markers(
    markers: DataFrame, column: str, sample: Sample
) -> DataFrame:
    """Compute the rolling minimum from prefix and suffix minimums within each period.

    A period is one window long, so a window contains the values that entered earlier or leave later in its period.
    """
    kind = col("kind")
    series = Series.plan(
        markers, ("period", *POOL), ("at", "kind", "obs_id"), sample=sample
    )
    scanned = series.scan(
        series.place(markers),
        entered=running_min(when(kind == _ENTERS, col(column))),
        leaving=running_min(when(kind == _LEAVES, col(column)), ScanRange.LATER),
    )
    return scanned.where(kind == _READS).withColumn(
        "recent_low", least("entered", "leaving")
    )
