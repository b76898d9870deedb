"""Range partitioning of skewed groups into slices: boundary selection and row assignment. Used by `Series`."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    from_json,
    get,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
)

from spotgauge.functions.numeric import flag, unit_hash
from spotgauge.operators.skew import GROUP_ROWS, PARTS, Sample

IS_SLICED = "_is_cut"
SLICE = "_slice"
IS_PRIMARY_ROW = "_is_own"

# Sampled sort keys per slice: enough to balance the slices and to limit context rows to an eighth of a slice.
_MIN_SAMPLES = 64
_SAMPLES_PER_CONTEXT_ROW = 8

_LOSSLESS_JSON = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}


def samples_per_slice(before: int, after: int) -> int:
    return max(_MIN_SAMPLES, _SAMPLES_PER_CONTEXT_ROW * (before + after))


@dataclass(frozen=True)
class SliceBoundaries:
    """The slice boundaries of all skewed groups.

    `points` is one constant array shared by all rows, and `groups` holds each group's offset and length within it.
    Each point holds the sort key at which a slice starts, and the key range of rows replicated across it as context.
    """

    keys: Sequence[str]
    order: Sequence[str]
    groups: DataFrame
    points: Column
    most_per_group: int

    @classmethod
    def choose(
        cls,
        sample: Sample,
        heavy: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        before: int,
        after: int,
    ) -> Self | None:
        """Split each `heavy` group of a `SkewProfile` into about `PARTS` slices. Return None if none can be split.

        Boundaries and context ranges come from a sample of the groups' distinct sort keys. The sample only balances
        the slices and never affects a result: any k sampled keys span at least k actual ones.
        """
        keys_per_slice = samples_per_slice(before, after)
        sampled_keys = (
            sample.rows.join(heavy, list(keys))
            .where(
                unit_hash(*order)
                < col(PARTS) * keys_per_slice / (col(GROUP_ROWS) * sample.fraction)
            )
            .select(*keys, *order)
            .distinct()
        )
        window = Window.partitionBy(*keys).orderBy(*order)
        sort_key = struct(*order)
        boundary = struct(
            sort_key.alias("start"),
            lag(sort_key, before).over(window).alias("context_from"),
            lead(sort_key, after).over(window).alias("context_until"),
        )
        boundaries = (
            sampled_keys.select(
                *keys,
                boundary.alias("point"),
                row_number().over(window).alias("number"),
            )
            .where(col("number") % keys_per_slice == 0)
            .groupBy(*keys)
            .agg(
                sort_array(collect_list("point")).alias("points"),
                count("*").cast("int").alias("_cut_count"),
            )
        )
        # Safe to collect: there is about one boundary per slice, and the skew profile bounds the number of slices.
        boundary_table = boundaries.withColumn(
            "points", to_json("points", _LOSSLESS_JSON)
        ).toArrow()
        if not boundary_table.num_rows:
            return None

        counts = boundary_table["_cut_count"].to_pylist()
        points_json = ",".join(
            array[1:-1] for array in boundary_table["points"].to_pylist()
        )
        offsets = pa.array(accumulate(counts[:-1], initial=0), pa.int32())
        group_ranges = boundary_table.drop_columns("points").append_column(
            "_first_cut", offsets
        )
        schema = boundaries.drop("points").schema.add("_first_cut", "integer")
        groups = heavy.sparkSession.createDataFrame(group_ranges, schema)
        points = from_json(
            lit(f"[{points_json}]"),
            boundaries.schema["points"].dataType,
            _LOSSLESS_JSON,
        )
        return cls(keys, order, broadcast(groups), points, max(counts))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `IS_SLICED`, `SLICE` and `IS_PRIMARY_ROW`, replicating rows that adjacent slices need as context."""
        sort_key = struct(*self.order)
        primary_slice = col("_home")

        def advance(acc: Column, step: Column) -> Column:
            return when(
                self._point(acc + step - 1)["start"] <= sort_key, acc + step
            ).otherwise(acc)

        # Binary search for the number of boundaries at or before the row's sort key.
        steps = lit(
            [1 << power for power in reversed(range(self.most_per_group.bit_length()))]
        )
        slice_index = when(col(IS_SLICED), aggregate(steps, lit(0), advance)).otherwise(
            0
        )
        copy_to_previous = (primary_slice > 0) & coalesce(
            sort_key < self._point(primary_slice - 1)["context_until"], lit(True)
        )
        copy_to_next = col(IS_SLICED) & (
            sort_key >= self._point(primary_slice)["context_from"]
        )
        return (
            df.join(self.groups, list(self.keys), "left")
            .withColumn(IS_SLICED, col("_cut_count").isNotNull())
            .withColumn("_home", slice_index)
            .withColumn(
                SLICE,
                explode(
                    sequence(
                        primary_slice - flag(copy_to_previous),
                        primary_slice + flag(copy_to_next),
                    )
                ),
            )
            .select(
                *df.columns,
                IS_SLICED,
                SLICE,
                (col(SLICE) == primary_slice).alias(IS_PRIMARY_ROW),
            )
        )

    def _point(self, index: Column) -> Column:
        """Return the boundary at `index` within the row's group, or null if the index is out of range."""
        return when(
            (index >= 0) & (index < col("_cut_count")),
            get(self.points, col("_first_cut") + index),
        )
