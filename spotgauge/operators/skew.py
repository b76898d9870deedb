"""Skew detection and salted joins for groups that are too large for one task."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from spotgauge.functions.numeric import sum_columns, coalesce_zero
from spotgauge.settings import BROADCAST_BYTES, SLICE_ROWS
from spotgauge.sources.scratch import materialize
from spotgauge.sources.sinks import (
    get_current_output,
    list_completed_outputs,
    replacing_output,
)

GROUP_ROWS = "_group_rows"
PARTS = "_parts"
SALT = "_salt"

# Parts are hash-partitioned across tasks, and many small parts balance better than a few large ones.
_PARTS_PER_SLICE = 4
# Rows sampled from a group at the slice size limit, enough to estimate its size within a few percent.
_SAMPLES_PER_SLICE = 1000

_TASKS_PER_CORE = 3
_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 500_000
_WORD_BYTES = 8


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_skewed_groups(spark: SparkSession) -> int:
    """Return the maximum number of groups to split: a few per shuffle partition, regardless of data size.

    Any group ranked below this limit by size is smaller than an average partition, so it cannot cause skew.
    """
    return max(4096, 4 * shuffle_partitions(spark))


def materialize_for_broadcast(df: DataFrame) -> DataFrame:
    """Collect a DataFrame once and mark it for broadcast. Its row count must be bounded by `max_skewed_groups`."""
    return broadcast(df.sparkSession.createDataFrame(df.toArrow(), df.schema))


@dataclass(frozen=True)
class Sample:
    """A random `fraction` of a DataFrame's rows, used to plan partitioning.

    A job samples once and passes the result to its steps, so they can size and split groups without extra scans.
    """

    rows: DataFrame
    fraction: float

    @classmethod
    def draw(cls, df: DataFrame, samples_per_part: int = 0) -> Self:
        """Sample enough rows for a `SkewProfile`, and at least `samples_per_part` for each part of a skewed group."""
        slice_samples = max(_SAMPLES_PER_SLICE, samples_per_part * _PARTS_PER_SLICE)
        fraction = min(1.0, slice_samples / SLICE_ROWS.of(df.sparkSession))
        return cls(df.sample(fraction, seed=0), fraction)

    def stored(self) -> Self:
        return self.through(materialize)

    def through(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply `transform` to the sampled rows. It must process each row independently."""
        return replace(self, rows=transform(self.rows))

    def where(self, condition: Column) -> Self:
        return self.through(lambda df: df.where(condition))


@dataclass(frozen=True)
class SkewProfile:
    """A DataFrame's estimated row count and its skewed groups, which need multiple tasks.

    `heavy` holds the keys, `GROUP_ROWS` and number of `PARTS` of the skewed groups, or is None if there are none. It
    has at most `max_skewed_groups` rows and twice as many parts, and is marked for broadcast.

    Sizes are estimated from a sample to avoid a full shuffle just for counting. They affect only how work is
    distributed, never the results.
    """

    total_rows: int
    heavy: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], sample: Sample | None = None
    ) -> Self:
        spark = df.sparkSession
        sample = sample or Sample.draw(df.select(*keys))
        slice_rows = SLICE_ROWS.of(spark)
        max_groups = max_skewed_groups(spark)
        fraction = sample.fraction
        counts = sample.rows.groupBy(*keys).count()
        # Collapse all non-skewed groups into a single row, which sorts first.
        is_skewed = col("count") > slice_rows * fraction
        group_cols = [
            is_skewed.alias("is_heavy"),
            *(when(is_skewed, col(key)).alias(key) for key in keys),
        ]
        sizes = counts.groupBy(*group_cols).agg(
            ceil(F.sum("count") / fraction).alias(GROUP_ROWS)
        )
        largest = (
            sizes.orderBy("is_heavy", desc(GROUP_ROWS), *keys)
            .limit(max_groups)
            .toArrow()
        )
        skewed = largest.filter(largest["is_heavy"])
        total_rows, skewed_rows = (
            sum(table[GROUP_ROWS].to_pylist()) for table in (largest, skewed)
        )
        if not skewed_rows:
            return cls(total_rows, None)
        num_parts = ceil(
            col(GROUP_ROWS)
            / max(slice_rows / _PARTS_PER_SLICE, skewed_rows / max_groups)
        ).alias(PARTS)
        skewed_df = spark.createDataFrame(skewed, sizes.schema).select(
            *keys, GROUP_ROWS, num_parts
        )
        return cls(total_rows, broadcast(skewed_df))


def task_count(spark: SparkSession, num_rows: int) -> int:
    """Return the number of tasks for a stage that is compute-intensive relative to its input size.

    Adaptive query execution sizes tasks by bytes and would give such a stage too few. Each window in the stage buffers
    all the rows of a task, so large inputs get more tasks than the session has shuffle partitions.
    """
    target_tasks = max(
        shuffle_partitions(spark),
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return max(
        2,
        min(target_tasks, num_rows // _MIN_ROWS_PER_TASK),
        math.ceil(num_rows / _MAX_ROWS_PER_TASK),
    )


def add_salt(df: DataFrame, spread_by: str) -> DataFrame:
    """Replace `PARTS` with a `SALT`, hashed from `spread_by`, that distributes each group's rows across its parts."""
    return df.withColumn(SALT, coalesce_zero(pmod(xxhash64(spread_by), PARTS))).drop(
        PARTS
    )


def replicate_per_salt(df: DataFrame) -> DataFrame:
    """Replicate each row once per `SALT` value of its group, and drop `PARTS`."""
    salts = sequence(lit(0), coalesce_zero(col(PARTS) - 1))
    return df.withColumn(SALT, explode(salts)).drop(PARTS)


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's size in bytes within a row: one word, plus the payload for variable-width types."""
    match dtype:
        case StringType() | BinaryType():
            payload_bytes = octet_length(value)
        case StructType(fields=fields):
            payload_bytes = sum_columns(
                _estimate_bytes(value[field.name], field.dataType) for field in fields
            )
        case MapType(keyType=key_type, valueType=value_type):
            payload_bytes = _estimate_bytes(
                map_keys(value), ArrayType(key_type)
            ) + _estimate_bytes(map_values(value), ArrayType(value_type))
        case ArrayType(elementType=NumericType()):
            payload_bytes = _WORD_BYTES * array_size(value).cast("long")
        case ArrayType(elementType=element_type):
            payload_bytes = aggregate(
                value,
                lit(0).cast("long"),
                lambda acc, x: acc + _estimate_bytes(x, element_type),
            )
        case _:
            return lit(_WORD_BYTES)
    return _WORD_BYTES + coalesce_zero(payload_bytes).cast("long")


@dataclass(frozen=True)
class LookupTable:
    """A lookup table with one or a few rows per join key, such as per-pool baselines, to join to the polls.

    The table grows with the data, so its size is checked before broadcasting. Above the broadcast threshold it uses a
    shuffle join with the skewed keys salted.
    """

    facts: DataFrame
    keys: tuple[str, ...]
    size_in_bytes: int

    @classmethod
    def of(cls, df: DataFrame, join_keys: Sequence[str]) -> Self:
        """Materialize `df` as a lookup table and estimate its size in bytes."""
        df = materialize(df)
        row_bytes = sum_columns(
            [
                lit(_WORD_BYTES),
                *(
                    _estimate_bytes(col(field.name), field.dataType)
                    for field in df.schema
                ),
            ]
        )
        return cls(
            df, tuple(join_keys), df.agg(coalesce_zero(F.sum(row_bytes))).first()[0]
        )

    @classmethod
    def saved(
        cls,
        spark: SparkSession,
        path: str,
        join_keys: Sequence[str],
        compute: Callable[[], Self],
    ) -> Self:
        """Load the lookup table from `path`. The first call computes and saves it for later runs to reuse."""
        if not any(list_completed_outputs(spark, path)):
            with replacing_output(spark, path) as output:
                output.table("facts", (lookup := compute()).facts)
            return lookup
        return cls.of(
            spark.read.parquet(get_current_output(spark, path).path("facts")), join_keys
        )

    @property
    def is_empty(self) -> bool:
        return self.size_in_bytes == 0

    @property
    def fits_broadcast(self) -> bool:
        return self.size_in_bytes <= BROADCAST_BYTES.of(self.facts.sparkSession)

    @property
    def hinted(self) -> DataFrame:
        """The lookup DataFrame, with a broadcast hint if it is within the broadcast threshold."""
        return broadcast(self.facts) if self.fits_broadcast else self.facts

    def attach(
        self,
        df: DataFrame,
        how: str = "inner",
        spread_by: str = "obs_id",
        reused: bool = False,
    ) -> DataFrame:
        """Join the lookup table to `df`. The `spread_by` column is hashed for salting and should vary within a key.

        If `reused` is set, the result of a shuffle join is materialized to avoid repeating the shuffle.
        """
        join_keys = list(self.keys)
        if self.fits_broadcast:
            return df.join(self.hinted, join_keys, how)
        skewed_groups = SkewProfile.of(df, join_keys).heavy
        if skewed_groups is None:
            joined_df = df.join(self.facts, join_keys, how)
        else:
            part_counts = skewed_groups.drop(GROUP_ROWS)
            replicated_df = replicate_per_salt(
                self.facts.join(part_counts, join_keys, "left")
            )
            joined_df = (
                add_salt(df.join(part_counts, join_keys, "left"), spread_by)
                .join(replicated_df, [*join_keys, SALT], how)
                .drop(SALT)
            )
        return materialize(joined_df) if reused else joined_df
