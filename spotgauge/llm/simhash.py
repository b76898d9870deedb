"""Near-duplicate detection using SimHash fingerprints and bit-sliced Hamming comparison.

Fingerprints within Hamming distance `radius` match on at least one of `radius + 1` disjoint bit sets, so they are
bucketed by their value on each set and compared only within a bucket. Oversized buckets are split recursively on their
remaining bits. This bounds the size of every bucket without missing any pair, even in a very large corpus or a very
large cluster of near-duplicates.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, explode, lit, struct
from xxhash import xxh64_intdigest

from spotgauge.llm.bit_slices import find_hamming_pairs
from spotgauge.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    star_edges,
    union_sets,
)
from spotgauge.llm.rows import ROW_KEY, join_documents, row_key, iter_utf8_texts
from spotgauge.operators.skew import LookupTable
from spotgauge.shipping import ship_package
from spotgauge.sources.scratch import materialize

_HASH_SEED = 42
_BUCKET_KEY = ["mask", "value"]


def simhash(text: bytes, shingle_size: int) -> int:
    """Return the SimHash of `text`: the bits set in the XXH64 hashes of more than half of its word shingles.

    A text with fewer than `shingle_size` words forms a single shingle. A text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def fingerprint_documents(documents: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Return `ROW_KEY` and `fingerprint` per row. Words are split on ASCII whitespace, and only A-Z are lowercased."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.array(
                (
                    simhash(text, shingle_size)
                    for text in iter_utf8_texts(batch["text"])
                ),
                pa.int64(),
            )
            yield pa.record_batch(
                {ROW_KEY: batch[ROW_KEY], "fingerprint": fingerprints}
            )

    ship_package(documents.sparkSession)
    keyed = documents.select(row_key().alias(ROW_KEY), "text")
    return keyed.mapInArrow(
        fingerprint_batches, f"{keyed.select(ROW_KEY).schema.toDDL()}, fingerprint long"
    )


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Split the unmasked bits into `radius + 1` bands and return `mask` extended by each, as signed 64-bit integers."""
    free_bits = [
        bit_value
        for bit_value in (*(1 << bit for bit in range(63)), -(1 << 63))
        if not mask & bit_value
    ]
    return [mask | sum(free_bits[band :: radius + 1]) for band in range(radius + 1)]


def _assign_buckets(
    fingerprints: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Assign fingerprints to size-limited buckets, returning rows of `mask`, `value` and `fingerprint`.

    Every pair within `radius` shares a bucket of at most `max_bucket_size` fingerprints.
    """
    spark, levels = fingerprints.sparkSession, []
    # A bucket with at most `radius` free bits cannot be split, and holds at most 2**radius fingerprints.
    max_bucket_size = max(max_bucket_size, 2**radius)
    pending, masks = fingerprints.select(
        lit(0).cast("long").alias("mask"), "fingerprint"
    ), [0]
    while masks:
        # The masks depend only on the radius, not on the number of fingerprints.
        refinements = pa.table(
            {"mask": masks, "finer": [_refine_mask(mask, radius) for mask in masks]}
        )
        bucketed = (
            materialize(pending.distinct())
            .join(broadcast(spark.createDataFrame(refinements)), "mask")
            .select(explode("finer").alias("mask"), "fingerprint")
            .withColumn("value", col("fingerprint").bitwiseAND(col("mask")))
        )
        oversized = LookupTable.of(
            bucketed.groupBy(_BUCKET_KEY).count().where(col("count") > max_bucket_size),
            _BUCKET_KEY,
        )
        flagged = oversized.attach(
            bucketed, "left", spread_by="fingerprint", reused=True
        )
        levels.append(
            flagged.where(col("count").isNull()).select(*_BUCKET_KEY, "fingerprint")
        )
        pending = flagged.where(col("count").isNotNull()).select("mask", "fingerprint")
        masks = (
            []
            if oversized.is_empty
            else [
                row.mask for row in oversized.facts.select("mask").distinct().collect()
            ]
        )
    return reduce(lambda left, right: left.union(right), levels)


def link_fingerprints(
    fingerprints: DataFrame, radius: int = 3, max_bucket_size: int = 8192
) -> DataFrame:
    """Return edges (`node`, `root`) with the same connectivity as all pairs within `radius`, without listing them."""

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = np.empty((0, 3), np.int64)
        for batch in chain(batches, [None]):
            rows = (
                carryover
                if batch is None
                else np.vstack([carryover, np.column_stack(batch.columns)])
            )
            bucket_starts = np.flatnonzero(
                np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))
            )
            # Carry over the last bucket, since it may continue in the next batch.
            bounds = (
                np.append(bucket_starts, len(rows)) if batch is None else bucket_starts
            )
            values = rows[: bounds[-1], 2].copy()
            carryover = rows[bounds[-1] :]
            roots = np.arange(len(values))
            for left, right in find_hamming_pairs(
                values.view(np.uint64), np.repeat(bounds[1:], np.diff(bounds)), radius
            ):
                union_sets(roots, left, right)
            yield star_edges(values, roots)

    ship_package(fingerprints.sparkSession)
    buckets = _assign_buckets(fingerprints, radius, max_bucket_size)
    return (
        buckets.repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY, "fingerprint")
        .mapInArrow(build_edges, EDGE_SCHEMA)
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_size: int = 3, radius: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, `ROW_KEY` and `leader` for each input row.

    A group is a connected component of fingerprints linked within Hamming distance `radius`. `leader` is the row key of
    its representative, the row with the smallest `doc_id`, and that id is the `component_id`. Texts with no words have
    fingerprint 0 and are linked like any other. Rows with duplicate ids are each grouped by their own text. Null ids
    sort last, so `component_id` is null only if every id in the group is null.
    """
    fingerprints = materialize(fingerprint_documents(documents, shingle_size))
    sort_key = struct(col(ROW_KEY)["doc_id"].isNull().alias("lacks_id"), ROW_KEY)
    roots = connected_components(
        link_fingerprints(fingerprints, radius)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = LookupTable.of(roots, ["fingerprint"]).attach(
        fingerprints, "left", spread_by=ROW_KEY, reused=True
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    groups = with_roots.groupBy("root").agg(
        F.min(sort_key)[ROW_KEY].alias("leader"), count("*").alias("members")
    )
    leaders = LookupTable.of(groups.where("members > 1").drop("members"), ["root"])
    leader = coalesce("leader", ROW_KEY)
    return leaders.attach(with_roots, "left", spread_by=ROW_KEY).select(
        f"{ROW_KEY}.doc_id",
        "fingerprint",
        leader["doc_id"].alias("component_id"),
        ROW_KEY,
        leader.alias("leader"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 3, radius: int = 3
) -> DataFrame:
    """Return each near-duplicate group's representative row, unchanged and only once even if it is duplicated."""
    groups = near_duplicate_groups(documents, shingle_size, radius)
    leader_keys = groups.where(col(ROW_KEY) == col("leader")).select(ROW_KEY).distinct()
    return join_documents(documents, leader_keys).select("document.*")
