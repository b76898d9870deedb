"""Fit one model per pool from additive aggregates, training all pools in the same Spark jobs.

On each pass, a learner sums statistics such as gradients or histograms over the rows and updates its state from the
totals. The sums can be computed per partition, so a task holds at most about `SLICE_ROWS` rows. For larger pools, Spark
merges the partial sums after every pass; a single-partition pool runs all its passes within one task. Partitioning
therefore affects the execution plan but not the model.
"""

import io
import logging
import math
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, posexplode
from pyspark.sql.pandas.types import from_arrow_schema

from spotgauge.keys import POOL
from spotgauge.operators.skew import (
    PARTS,
    SALT,
    LookupTable,
    replicate_per_salt,
    add_salt,
    task_count,
)
from spotgauge.settings import SLICE_ROWS
from spotgauge.shipping import ship_package
from spotgauge.sources.scratch import materialize

logger = logging.getLogger(__name__)

_MAX_LOGGED_FAILURES = 10
# Partitions are serialised in blocks of this many rows to keep individual values small for Parquet and Arrow.
_BLOCK_ROWS = 8192
_POOL_FIELDS = [(key, pa.string()) for key in POOL]
_DOUBLE_ARRAY_TYPE = pa.list_(pa.float64())

# Maps the learner state to the partial sums for one block.
BlockAggregator = Callable[[np.ndarray], np.ndarray]


class Learner(Protocol):
    """A learning algorithm whose state is a flat array, initially empty. `pool_stats` is the pool's statistics row."""

    model_schema: pa.Schema

    def prepare(self, x: np.ndarray, label: np.ndarray, pool_stats: dict) -> np.ndarray:
        """Build the input matrix for the training passes, with one row per sample."""

    def summer(self, block: np.ndarray) -> BlockAggregator: ...

    def update(
        self, state: np.ndarray, totals: np.ndarray, pool_stats: dict
    ) -> np.ndarray | dict:
        """Return the next state, or the model columns once training has finished."""


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def apply_to_pool_partitions(
    df: DataFrame,
    pool_sizes: LookupTable,
    shared_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
    row_id: str = "obs_id",
) -> DataFrame:
    """Apply `func` to each salted partition of a pool in `df`, along with all of that pool's rows in `shared_df`.

    `pool_sizes` provides each pool's `samples` count.
    """
    spark, group_keys = df.sparkSession, (*POOL, SALT)
    ship_package(spark)
    num_partitions = ceil(col("samples") / SLICE_ROWS.of(spark))
    salted_df = add_salt(
        pool_sizes.attach(df, spread_by=row_id).withColumn(PARTS, num_partitions),
        row_id,
    )
    # Re-alias the columns to avoid self-join ambiguity when both sides derive from the same table.
    replicated_df = replicate_per_salt(
        shared_df.toDF(*shared_df.columns).withColumns(
            {PARTS: num_partitions, "parts": num_partitions}
        )
    )
    num_tasks = task_count(
        spark, pool_sizes.facts.agg(F.sum("samples")).first()[0] or 0
    )
    salted_groups, replicated_groups = (
        side.repartition(num_tasks, *group_keys).groupBy(*group_keys)
        for side in (salted_df, replicated_df)
    )
    return salted_groups.cogroup(replicated_groups).applyInArrow(
        func, from_arrow_schema(schema, prefer_timestamp_ntz=True)
    )


def _update_pool_state(
    learner: Learner, state: np.ndarray, totals: np.ndarray, pool_stats: dict
) -> dict:
    """Return the pool's next `state`, its fitted model, or a `failure` reason."""
    try:
        if not np.isfinite(totals).all():
            raise OverflowError("The sums over the pool are not finite")
        result = learner.update(state, totals, pool_stats)
    except (ArithmeticError, np.linalg.LinAlgError) as error:
        return {"failure": f"{type(error).__name__}: {error}"}
    return result if isinstance(result, dict) else {"state": result}


def _serialize_block(block: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, block)
    return buffer.getvalue()


def fit_pools(learner: Learner, samples: DataFrame, pools: DataFrame) -> DataFrame:
    """Fit all pools and return one row each, with the pool keys and either the model columns or a `failure`.

    A failed fit does not affect other pools. `samples` must have `obs_id`, `x` and `label`. `pools` must be
    materialised and have the `samples` count and any statistics the learner needs.
    """
    progress_fields = [
        ("failure", pa.string()),
        ("state", _DOUBLE_ARRAY_TYPE),
        ("parts", pa.int64()),
    ]
    schema = pa.schema([*_POOL_FIELDS, *learner.model_schema, *progress_fields])
    block_schema = pa.schema([*schema, (SALT, pa.int64()), ("block", pa.binary())])

    def fit_or_prepare_partition(partition: pa.Table, pool: pa.Table) -> pa.Table:
        if not partition.num_rows:
            return block_schema.empty_table()
        (pool_stats,), partition = pool.to_pylist(), partition.sort_by("obs_id")
        matrix, result = learner.prepare(
            as_matrix(partition["x"]), partition["label"].to_numpy(), pool_stats
        ), {"state": np.empty(0)}
        if pool_stats["parts"] > 1:
            blocks = np.array_split(matrix, math.ceil(len(matrix) / _BLOCK_ROWS))
            return pa.Table.from_pylist(
                [
                    pool_stats | result | {"block": _serialize_block(block)}
                    for block in blocks
                ],
                block_schema,
            )
        aggregator = learner.summer(matrix)
        while "state" in result:
            result = _update_pool_state(
                learner, result["state"], aggregator(result["state"]), pool_stats
            )
        return pa.Table.from_pylist([pool_stats | result], block_schema)

    pool_sizes = LookupTable.of(pools.select(*POOL, "samples"), POOL)
    initial_df = materialize(
        apply_to_pool_partitions(
            samples.select(*POOL, "obs_id", "x", "label"),
            pool_sizes,
            pools,
            fit_or_prepare_partition,
            block_schema,
        )
    )
    models = initial_df.where("state IS NULL").select(*schema.names)
    blocks = initial_df.where("state IS NOT NULL")
    pending_df = blocks.select(*POOL, "state", "parts").distinct()
    while not pending_df.isEmpty():
        results_df = materialize(
            _run_training_pass(
                learner, blocks.select(*POOL, SALT, "block"), pending_df, pools, schema
            )
        )
        if not (finished_df := results_df.where("state IS NULL")).isEmpty():
            models = models.union(finished_df)
        pending_df = results_df.where("state IS NOT NULL").select(*pending_df.columns)
    log_failures(type(learner).__name__, models)
    return models.drop("state", "parts")


def _run_training_pass(
    learner: Learner,
    blocks: DataFrame,
    pending_df: DataFrame,
    pools: DataFrame,
    schema: pa.Schema,
) -> DataFrame:
    """Compute partial sums per block, merge them element-wise per pool, and update each pending pool's state."""
    sums_schema = pa.schema([*_POOL_FIELDS, ("sums", _DOUBLE_ARRAY_TYPE)])

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregators = (
                learner.summer(np.load(io.BytesIO(block.as_py())))
                for block in batch["block"]
            )
            sums = [
                aggregator(state.values.to_numpy())
                for aggregator, state in zip(aggregators, batch["state"])
            ]
            yield pa.record_batch(
                [*batch.select(POOL).columns, sums], schema=sums_schema
            )

    def update_state(totals: pa.Table, pool: pa.Table) -> pa.Table:
        (pool_stats,), ordered_totals = (
            pool.to_pylist(),
            totals.sort_by("cell")["total"].to_numpy(),
        )
        result = _update_pool_state(
            learner, np.array(pool_stats.pop("state")), ordered_totals, pool_stats
        )
        return pa.Table.from_pylist([pool_stats | result], schema)

    states = replicate_per_salt(pending_df.withColumnRenamed("parts", PARTS))
    blocks_with_state = blocks.join(
        LookupTable.of(states, [*POOL, SALT]).hinted, [*POOL, SALT]
    )
    partial_sums = blocks_with_state.mapInArrow(
        sum_blocks, from_arrow_schema(sums_schema)
    ).select(*POOL, posexplode("sums"))
    totals = partial_sums.groupBy(*POOL, col("pos").alias("cell")).agg(
        F.sum("col").alias("total")
    )
    by_pool = totals.groupBy(*POOL).cogroup(
        pools.join(pending_df, list(POOL)).groupBy(*POOL)
    )
    return by_pool.applyInArrow(update_state, from_arrow_schema(schema))


def join_models(df: DataFrame, models: DataFrame, *columns: str) -> DataFrame:
    """Join the given model `columns` to `df`, dropping rows whose pool has no fitted model."""
    return LookupTable.of(
        models.where("failure IS NULL").select(*POOL, *columns), POOL
    ).attach(df)


def failures(models: DataFrame) -> DataFrame:
    return models.where("failure IS NOT NULL").select(*POOL, "failure")


def log_failures(method: str, models: DataFrame) -> None:
    for *pool, reason in failures(models).orderBy(*POOL).take(_MAX_LOGGED_FAILURES):
        logger.warning(
            "%s could not be fitted for the pool %s: %s", method, "/".join(pool), reason
        )
