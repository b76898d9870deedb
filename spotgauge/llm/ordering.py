"""Operations over a global sort order that avoid moving all rows into a single partition."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_set,
    concat,
    from_json,
    get,
    lit,
    size,
    sort_array,
    spark_partition_id,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from spotgauge.functions.numeric import unit_hash
from spotgauge.sources.scratch import materialize

_SAMPLES_PER_RANGE = 24


def running_totals(df: DataFrame, order_by: Sequence[str], **totals: str) -> DataFrame:
    """Add an inclusive cumulative sum for each `name=column`. The summed columns must not contain nulls.

    Rows are range-partitioned and materialized. Each partition then adds its local running sum to the total of the
    preceding partitions. Only these offsets, one per shuffle partition, are collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    range_sums = partitioned.groupBy("_range").agg(
        *(F.sum(column).alias(name) for name, column in totals.items())
    )
    sums_by_range = {row["_range"]: row for row in range_sums.collect()}
    num_ranges = max(sums_by_range, default=0) + 1

    def get_offset(name: str) -> Column:
        offsets = accumulate(
            (
                sums_by_range[i][name] if i in sums_by_range else 0
                for i in range(num_ranges)
            ),
            initial=0,
        )
        return from_json(
            lit(json.dumps(list(offsets))), ArrayType(range_sums.schema[name].dataType)
        )[col("_range")]

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        name: get_offset(name) + F.sum(column).over(window)
        for name, column in totals.items()
    }
    return (
        partitioned.repartitionById(num_ranges, "_range")
        .withColumns(running_sums)
        .drop("_range")
    )


@dataclass(frozen=True)
class RangeBounds:
    """Contiguous key ranges of roughly equal weight. Unlike Spark's range partitioning, they are deterministic.

    `ends` is a constant array of inclusive upper bounds, one per range. Each bound is a key that occurs in the data.
    """

    key: Column
    ends: Column
    count: int

    @classmethod
    def choose(
        cls,
        df: DataFrame,
        key: str,
        weight: Column,
        least_weight: int,
        most_ranges: int,
    ) -> Self:
        """Choose bounds from a weighted hash sample of the keys. The sample size depends only on `most_ranges`."""
        total_weight, max_key_json = df.agg(
            F.sum(weight), to_json(array(F.max(key)))
        ).first()
        range_weight = max(least_weight, (total_weight or 0) / most_ranges)
        sample = df.where(unit_hash(key) * range_weight < weight * _SAMPLES_PER_RANGE)
        key_array_type = df.select(array(key)).schema[0].dataType
        sorted_keys = sort_array(collect_set(key))
        split_points = F.filter(
            sorted_keys, lambda _, index: (index + 1) % _SAMPLES_PER_RANGE == 0
        )
        max_key_array = from_json(lit(max_key_json), key_array_type)
        bounds = concat(
            F.filter(split_points, lambda point: point < max_key_array[0]),
            max_key_array,
        )
        bounds_json, num_ranges = sample.agg(to_json(bounds), size(bounds)).first()
        return cls(col(key), from_json(lit(bounds_json), key_array_type), num_ranges)

    @property
    def number(self) -> Column:
        """The zero-based range index of each row, found by binary search."""

        def advance(index: Column, step: Column) -> Column:
            return when(
                get(self.ends, index + step - 1) < self.key, index + step
            ).otherwise(index)

        steps = lit([1 << power for power in reversed(range(self.count.bit_length()))])
        return aggregate(steps, lit(0), advance)
