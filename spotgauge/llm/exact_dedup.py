"""Exact deduplication with an extendible hash index on shared storage, using only DataFrame operations.

A text's key is a hash of its bytes, and a directory maps the key's leading bits to a bucket. While buckets exceed
capacity, the directory doubles and those buckets split. A bucket that stays too large because one text is heavily
duplicated gets overflow pages instead. Each page is processed by one task, which chains the texts that share a key and
compares their bytes. Texts are shuffled once, and a hash collision can never merge two distinct texts.

An index is a folder of two Parquet tables: `directory/`, and `pages/` with one entry per document.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from spotgauge.llm.rows import ROW_KEY, join_documents, row_key, text_or_empty
from spotgauge.operators.skew import shuffle_partitions
from spotgauge.sources.scratch import materialize, create_scratch_folder

_KEY_BITS = 63
# Caps the broadcast directory at about a million slots of three numbers each. Beyond that, buckets grow instead.
_MAX_DEPTH = 20
_MAX_DOUBLINGS = 3
_BUCKETS_PER_TASK = 4
_ENTRY_BYTES = 64


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces, which need no change."""
    return regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _build_directory(rows: DataFrame, bucket_bytes: int) -> tuple[DataFrame, int]:
    """Return the occupied slots, with their bucket's `local_depth`, `first_key` and `pages`, and the global depth."""
    max_depth_slot = shiftright("key", _KEY_BITS - _MAX_DEPTH).alias("slot")
    max_depth_sizes = materialize(
        rows.groupBy(max_depth_slot).agg(
            F.sum(octet_length("content") + _ENTRY_BYTES).alias("bytes")
        )
    )

    def compute_slot_sizes(depth: int) -> DataFrame:
        return max_depth_sizes.groupBy(
            shiftright("slot", _MAX_DEPTH - depth).alias("slot")
        ).agg(F.sum("bytes").alias("bytes"))

    total_bytes = max_depth_sizes.agg(F.sum("bytes")).first()[0] or 1
    balanced_bucket_bytes = total_bytes / (
        _BUCKETS_PER_TASK * shuffle_partitions(rows.sparkSession)
    )
    capacity = max(
        min(bucket_bytes, balanced_bucket_bytes),
        total_bytes / 2 ** (_MAX_DEPTH - _MAX_DOUBLINGS),
    )
    exceeds_capacity = col("load") > capacity

    # At any smaller depth the average bucket would exceed capacity.
    depth = int(math.log2(total_bytes / capacity))
    directory = compute_slot_sizes(depth).select(
        "slot", lit(depth).alias("local_depth"), col("bytes").alias("load")
    )
    for _ in range(_MAX_DOUBLINGS):
        if directory.where(exceeds_capacity).isEmpty():
            break
        depth += 1
        doubled_directory = directory.withColumn(
            "slot", explode(array(2 * col("slot"), 2 * col("slot") + 1))
        )
        split_directory = doubled_directory.join(
            compute_slot_sizes(depth), "slot"
        ).select(
            "slot",
            when(exceeds_capacity, depth)
            .otherwise(col("local_depth"))
            .alias("local_depth"),
            when(exceeds_capacity, col("bytes")).otherwise(col("load")).alias("load"),
        )
        directory = materialize(split_directory)

    first_key = expr(
        f"shiftleft(shiftright(slot, {depth} - local_depth), {_KEY_BITS} - local_depth)"
    )
    columns = {
        "global_depth": lit(depth),
        "first_key": first_key,
        "pages": ceil(col("load") / capacity),
    }
    return directory.withColumns(columns), depth


def _build_pages(rows: DataFrame, directory: DataFrame, depth: int) -> DataFrame:
    """Build one entry per row. Identical texts in a page share one `link` of their key's chain and one head entry."""
    partitioned = (
        rows.withColumn("slot", shiftright("key", _KEY_BITS - depth))
        .join(broadcast(directory.select("slot", "first_key", "pages")), "slot", "left")
        .withColumn("page", pmod(xxhash64(ROW_KEY), col("pages")))
        .repartition("first_key", "page")
    )
    doc_id = col(ROW_KEY)["doc_id"]
    chain_keys = ("first_key", "page", "key")
    content_window = Window.partitionBy(*chain_keys, "content").orderBy(
        doc_id.asc_nulls_last(), ROW_KEY
    )
    unbounded_window = content_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    entries = partitioned.withColumns(
        {
            "is_head": row_number().over(content_window) == 1,
            "head_id": F.min(doc_id).over(unbounded_window),
            "link_size": count("*").over(unbounded_window),
        }
    )
    has_overflow = col("pages") > 1
    return entries.select(
        *chain_keys,
        dense_rank()
        .over(Window.partitionBy(*chain_keys).orderBy("content"))
        .alias("link"),
        ROW_KEY,
        "is_head",
        "head_id",
        "link_size",
        sha2("content", 256).alias("text_sha256"),
        has_overflow.alias("overflows"),
        # Store the content only where it is needed to match duplicates across overflow pages.
        when(has_overflow & col("is_head"), col("content")).alias("content"),
    )


@dataclass(frozen=True)
class ExactDedupIndex:
    """The directory and page tables of an exact deduplication index."""

    directory: DataFrame
    pages: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        folder: str | None = None,
        bucket_bytes: int = 64 * 1024 * 1024,
        hash_fn: Callable[[Column], Column] = xxhash64,
    ) -> Self:
        """Index whitespace-normalized texts in `folder` (default: a scratch folder). No option affects the groups."""
        spark = documents.sparkSession
        folder = folder or create_scratch_folder(spark, "exact-index")
        rows = documents.select(
            row_key().alias(ROW_KEY),
            normalize_whitespace(text_or_empty()).alias("content"),
        )
        rows = rows.withColumn(
            "key", shiftrightunsigned(hash_fn(col("content")), 64 - _KEY_BITS)
        )
        directory, depth = _build_directory(rows, bucket_bytes)
        directory.write.parquet(f"{folder}/directory")
        _build_pages(
            rows, spark.read.parquet(f"{folder}/directory"), depth
        ).write.parquet(f"{folder}/pages")
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        return cls(
            spark.read.parquet(f"{folder}/directory"),
            spark.read.parquet(f"{folder}/pages"),
        )

    def groups(self) -> DataFrame:
        """Return one row per indexed row: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `ROW_KEY`.

        Exactly one row per duplicate group is kept, even if rows are identical: one with the smallest `doc_id`. Null
        ids sort last, so `keep_id` is null only when every id in the group is null.
        """
        join_keys = ["key", "page", "link"]
        content_window = Window.partitionBy("key", "content").orderBy(
            asc_nulls_last("head_id"), ROW_KEY
        )
        unbounded_window = content_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        cross_page_groups = self.pages.where("overflows AND is_head").select(
            *join_keys,
            F.min("head_id").over(unbounded_window).alias("keep_id"),
            F.sum("link_size").over(unbounded_window).alias("group_size"),
            (row_number().over(content_window) == 1).alias("is_first_page"),
        )
        single_page_columns = {
            "keep_id": col("head_id"),
            "group_size": col("link_size"),
            "is_first_page": lit(True),
        }
        single_page_entries = self.pages.where("NOT overflows").withColumns(
            single_page_columns
        )
        overflow_entries = self.pages.where("overflows").join(
            cross_page_groups, join_keys
        )
        is_kept = (col("is_head") & col("is_first_page")).alias("kept")
        return single_page_entries.unionByName(overflow_entries).select(
            f"{ROW_KEY}.doc_id",
            "keep_id",
            "group_size",
            is_kept,
            "text_sha256",
            ROW_KEY,
        )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the `documents` that `ExactDedupIndex.groups` marks as kept, unchanged."""
    return join_documents(
        documents,
        ExactDedupIndex.build(documents).groups().where("kept").select(ROW_KEY),
    ).select("document.*")
