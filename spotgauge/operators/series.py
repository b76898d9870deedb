"""Exact window functions over ordered groups of any size.

`Window.partitionBy(pool)` sends a whole pool to one task, and one pool can hold a third of all rows. A `Series`
splits such skewed groups into consecutive slices and partitions by group and slice instead:

* Bounded windows (lags, rolling means) use overlap rows: copies of the nearest rows from adjacent slices.
* Unbounded windows (running totals, fills) apply a carry computed from one summary row per slice.

Only skewed groups are split, so without skew this reduces to a plain window. For feature sets with many sliding
frames, `compute` does the same on Arrow columns, in one sort and one pass.

    series = Series.plan(prices, POOL, POLL_ORDER, before=1)
    rows = series.spread(prices).withColumn("previous", F.lag("spot_price").over(series.window()))
    rows = series.scan(series.own(rows), position=running_total(F.lit(1)))
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    last,
    lead,
    least,
    lit,
    when,
)

from spotgauge.functions.numeric import ColumnOrName, as_column, coalesce_zero
from spotgauge.operators.cuts import (
    IS_SLICED,
    IS_PRIMARY_ROW,
    SLICE,
    SliceBoundaries,
    samples_per_slice,
)
from spotgauge.operators.skew import (
    SkewProfile,
    Sample,
    materialize_for_broadcast,
    task_count,
)
from spotgauge.operators.slices import Slices
from spotgauge.shipping import ship_package
from spotgauge.sources.scratch import materialize

# Maps slices, including their overlap rows, to double columns keyed by name.
Measures = Callable[[Slices], Mapping[str, pa.Array]]


class ScanRange(Enum):
    """The rows of a group that a scan covers, always including the current row."""

    EARLIER = "earlier"
    LATER = "later"
    ALL = "all"


@dataclass(frozen=True)
class Scan:
    """An unbounded window aggregate that can be computed slice by slice.

    `aggregate` runs over the rows of a slice and again over the per-slice results. `combine(local, carry)` merges a
    row's slice-local result with the result from the other slices in range.
    """

    value: Column
    reach: ScanRange
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_total(
    column: ColumnOrName, scan_range: ScanRange = ScanRange.EARLIER
) -> Scan:
    """Build a scan that sums the non-null values."""
    return Scan(
        as_column(column),
        scan_range,
        F.sum,
        lambda local, carry: coalesce(local + carry, local, carry),
    )


def running_min(
    column: ColumnOrName, scan_range: ScanRange = ScanRange.EARLIER
) -> Scan:
    """Build a scan that finds the minimum non-null value."""
    return Scan(as_column(column), scan_range, F.min, least)


def forward_fill(column: ColumnOrName) -> Scan:
    """Build a scan that forward-fills nulls with the previous non-null value, with no limit on the gap."""
    return Scan(
        as_column(column), ScanRange.EARLIER, partial(last, ignorenulls=True), coalesce
    )


def next_known(column: ColumnOrName) -> Scan:
    """Build a scan that backward-fills nulls with the next non-null value, with no limit on the gap."""
    return Scan(
        as_column(column), ScanRange.LATER, partial(last, ignorenulls=True), coalesce
    )


@dataclass(frozen=True)
class Series:
    """Grouping keys, sort order and slice boundaries for skewed groups. Tied rows always share a slice."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    tasks: int
    has_heavy_groups: bool
    cuts: SliceBoundaries | None

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        before: int = 0,
        after: int = 0,
        sample: Sample | None = None,
    ) -> Self:
        """Detect and split skewed groups, for windows with `before` preceding and `after` following positions.

        This scans the key and ordering columns once, or not at all if a materialized `sample` of the rows is given.
        """
        sample = (
            sample
            or Sample.draw(
                rows.select(*keys, *order_by), samples_per_slice(before, after)
            ).stored()
        )
        profile = SkewProfile.of(rows, keys, sample)
        num_tasks = task_count(rows.sparkSession, profile.total_rows)
        is_skewed = profile.heavy is not None
        boundaries = (
            SliceBoundaries.choose(sample, profile.heavy, keys, order_by, before, after)
            if is_skewed
            else None
        )
        return cls(tuple(keys), tuple(order_by), num_tasks, is_skewed, boundaries)

    @property
    def is_cut(self) -> bool:
        return self.cuts is not None

    @property
    def partition(self) -> tuple[str, ...]:
        """The partition columns that identify a slice in the output of `spread`."""
        return (*self.keys, IS_SLICED, SLICE) if self.is_cut else self.keys

    def window(self, *extra_keys: str) -> WindowSpec:
        """Return the ordered window over the output of `spread`, further partitioned by any `extra_keys`."""
        return Window.partitionBy(*self.partition, *extra_keys).orderBy(*self.order)

    def trailing(self, length: int) -> WindowSpec:
        """Return a window frame of up to `length` rows ending at the current row."""
        return self.window().rowsBetween(1 - length, 0)

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition by slice, copying overlap rows to the adjacent slices that need them."""
        sliced_df = (
            self.cuts.assign(rows)
            if self.is_cut
            else rows.withColumn(IS_PRIMARY_ROW, lit(True))
        )
        return sliced_df.repartition(self.tasks, *self.partition)

    @staticmethod
    def own(rows: DataFrame) -> DataFrame:
        """Drop the overlap rows once the bounded windows have been computed."""
        return rows.where(IS_PRIMARY_ROW).drop(IS_PRIMARY_ROW)

    def place(self, rows: DataFrame) -> DataFrame:
        """Repartition by slice, without overlap rows."""
        return self.own(self.spread(rows))

    def scan(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Add or replace one column per scan. Rows must be in their primary slices only, with no ordering ties.

        Split groups are materialized after the per-slice pass so that computing the carries does not repeat it.
        """
        windows = self._scan_windows({scan.reach for scan in scans.values()})
        local_cols = {
            name: scan.aggregate(scan.value).over(_window_frame(windows, scan.reach))
            for name, scan in scans.items()
        }
        if not self.is_cut:
            return rows.withColumns(local_cols)

        end_flags = {
            f"_ends_{scan_range.value}": lead(lit(1)).over(window).isNull()
            for scan_range, window in windows.items()
        }
        sliced_df = materialize(
            rows.where(IS_SLICED).withColumns(local_cols | end_flags)
        )
        totals = [
            F.max(when(col(f"_ends_{scan.reach.value}"), col(name)))
            for name, scan in scans.items()
        ]
        carries = [
            scan.aggregate(total)
            .over(self._other_slices(scan.reach))
            .alias(f"_carry_{name}")
            for (name, scan), total in zip(scans.items(), totals)
        ]
        carry_df = materialize_for_broadcast(
            sliced_df.where(" OR ".join(end_flags))
            .groupBy(*self.partition)
            .agg(*carries)
        )
        combined = {
            name: _with_carry(scan, col(name), col(f"_carry_{name}"))
            for name, scan in scans.items()
        }
        unsliced_df = rows.where(~col(IS_SLICED)).withColumns(local_cols)
        return unsliced_df.unionByName(
            sliced_df.join(carry_df, list(self.partition))
            .withColumns(combined)
            .select(*unsliced_df.columns)
        )

    def backfill(
        self, rows: DataFrame, columns: Sequence[str], **scans: Scan
    ) -> DataFrame:
        """Fill nulls in `columns` with the next non-null value, or 0 if none. Extra `scans` run in the same pass."""
        filled_df = self.scan(
            rows, **{name: next_known(name) for name in columns}, **scans
        )
        return filled_df.withColumns(
            {name: expr(f"coalesce({name}, 0)") for name in columns}
        )

    def compute(
        self,
        sliced_df: DataFrame,
        func: Measures,
        output_cols: Sequence[str],
        fill_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Return the primary rows with `output_cols` from `func`, their `place_from_end`, and their group's `length`.

        `fill_cols` are filled as in `backfill`. Split groups are processed twice, first only to compute their
        carries, so the wide rows are never sorted or materialized.
        """
        result = self._compute_in_slices(sliced_df, func, output_cols, fill_cols)
        if self.is_cut:
            scans = {name: next_known(name) for name in fill_cols}
            scans["place_from_end"] = running_total("place_from_end", ScanRange.LATER)
            scans["length"] = Scan(
                col("length"),
                ScanRange.ALL,
                F.sum,
                lambda local, carry: coalesce(carry, local),
            )
            first_rows = self._compute_in_slices(
                sliced_df.where(IS_SLICED), func, output_cols, fill_cols
            ).where("place_from_end = length")
            carries = [
                scan.aggregate(scan.value)
                .over(self._other_slices(scan.reach))
                .alias(f"_carry_{name}")
                for name, scan in scans.items()
            ]
            combined = {
                name: scan.combine(scan.value, col(f"_carry_{name}"))
                for name, scan in scans.items()
            }
            carry_df = materialize_for_broadcast(
                first_rows.select(*self.partition, *carries)
            )
            result = (
                result.join(carry_df, list(self.partition), "left")
                .withColumns(combined)
                .select(*result.columns)
            )
        return result.withColumns({name: coalesce_zero(name) for name in fill_cols})

    def _compute_in_slices(
        self,
        sliced_df: DataFrame,
        func: Measures,
        output_cols: Sequence[str],
        fill_cols: Sequence[str],
    ) -> DataFrame:
        dtypes = dict.fromkeys(output_cols, "double") | dict.fromkeys(
            ("place_from_end", "length"), "long"
        )
        schema = (
            sliced_df.drop(IS_PRIMARY_ROW)
            .withColumns(
                {name: lit(None).cast(dtype) for name, dtype in dtypes.items()}
            )
            .schema
        )
        keys, columns = self.partition, schema.names

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for slices in Slices.gather(batches, keys):
                # Match SQL semantics: floating-point overflow is not an error.
                with np.errstate(all="ignore"):
                    arrays = {
                        name: slices[name] for name in slices.rows.column_names
                    } | dict(func(slices))
                primary = Slices(pa.table(arrays).filter(slices[IS_PRIMARY_ROW]), keys)
                derived = {
                    name: primary.next_known(primary[name]) for name in fill_cols
                }
                derived |= {
                    "place_from_end": primary.after + 1,
                    "length": primary.before + primary.after + 1,
                }
                yield pa.record_batch(
                    {
                        name: derived[name] if name in derived else primary[name]
                        for name in columns
                    }
                )

        ship_package(sliced_df.sparkSession)
        return sliced_df.sortWithinPartitions(*keys, *self.order).mapInArrow(
            process_partition, schema
        )

    def _scan_windows(self, scan_ranges: set[ScanRange]) -> dict[ScanRange, WindowSpec]:
        """Return the ordered window for each scan range. Whole-group scans reuse another's order to avoid a sort."""
        ascending = self.window()
        descending = Window.partitionBy(*self.partition).orderBy(*map(desc, self.order))
        windows = {
            ScanRange.EARLIER: ascending,
            ScanRange.LATER: descending,
            ScanRange.ALL: descending if ScanRange.LATER in scan_ranges else ascending,
        }
        return {
            scan_range: window
            for scan_range, window in windows.items()
            if scan_range in scan_ranges
        }

    def _other_slices(self, scan_range: ScanRange) -> WindowSpec:
        window = Window.partitionBy(*self.keys)
        if scan_range is ScanRange.ALL:
            return window
        order = desc(SLICE) if scan_range is ScanRange.LATER else asc(SLICE)
        return window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def _window_frame(
    windows: dict[ScanRange, WindowSpec], scan_range: ScanRange
) -> WindowSpec:
    # Look ahead by reversing the sort order: a frame from the current row to the end takes quadratic time in Spark.
    end = (
        Window.unboundedFollowing if scan_range is ScanRange.ALL else Window.currentRow
    )
    return windows[scan_range].rowsBetween(Window.unboundedPreceding, end)


def _with_carry(scan: Scan, local: Column, carry: Column) -> Column:
    return carry if scan.reach is ScanRange.ALL else scan.combine(local, carry)
