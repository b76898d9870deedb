"""Deduplicate lines that many documents share, such as menus, footers and quoted passages.

Two Bloom filters record which line hashes were seen once and which twice. Most lines are unique and fail the second
filter, so only duplicate candidates are shuffled by their text, to count them exactly and choose the document that
retains them. The filters are only an optimization and never affect the result.

The filters are sharded by hash, so they grow with the corpus instead of saturating. Each shard is built and probed by
the same task, so filters are never shuffled or broadcast. The tables of candidates and of lines to drop are broadcast
if their measured size allows; otherwise, the documents are shuffled once for the joins.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    flatten,
    inline,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from spotgauge.llm.rows import (
    ROW_KEY,
    bind,
    pack_documents,
    row_key,
    text_or_empty,
    iter_utf8_texts,
)
from spotgauge.operators.skew import LookupTable, shuffle_partitions
from spotgauge.shipping import ship_package
from spotgauge.sources.buckets import BucketSpec, max_buckets
from spotgauge.sources.scratch import materialize, create_scratch_folder

_WHITESPACE = " \t\n\v\f\r"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BITS_PER_HASH = 5
_HASHES_PER_SHARD = 1 << 15


def _split_lines(column_name: str) -> Column:
    return split(text_or_empty(column_name), "\n")


def _cumulative_counts(values: np.ndarray) -> np.ndarray:
    """Return the running occurrence count of each value, starting at 1."""
    order = np.argsort(values, kind="stable")
    counts = np.empty(len(values), int)
    counts[order] = np.arange(1, len(values) + 1) - np.searchsorted(
        values[order], values[order]
    )
    return counts


def hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Return `ROW_KEY`, `hash` and `line_numbers` per document and distinct line key of length `min_chars` or more.

    `sighting` is a hash's running count in its batch, capped at 3. Once it reaches 2, the task's later batches emit 3.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_twice = np.empty(0, np.int64)
        for batch in batches:
            row_indices, hashes, line_numbers = [], [], []
            for row_index, text in enumerate(iter_utf8_texts(batch["text"])):
                line_numbers_by_key = defaultdict(list)
                for line_number, key in enumerate(
                    map(bytes.strip, text.lower().split(b"\n"))
                ):
                    if len(key.decode(errors="replace")) >= min_chars:
                        line_numbers_by_key[key].append(line_number)
                row_indices += [row_index] * len(line_numbers_by_key)
                hashes += map(xxh3_64_intdigest, line_numbers_by_key)
                line_numbers += line_numbers_by_key.values()
            hashes = np.array(hashes, np.uint64).view(np.int64)
            occurrences = np.where(
                np.isin(hashes, seen_twice), 3, _cumulative_counts(hashes).clip(max=3)
            )
            seen_twice = np.append(seen_twice, hashes[occurrences == 2])
            yield pa.record_batch(
                {
                    ROW_KEY: batch[ROW_KEY].take(pa.array(row_indices, pa.int32())),
                    "hash": hashes,
                    "line_numbers": pa.array(line_numbers, pa.list_(pa.int32())),
                    "sighting": occurrences.astype(np.int8),
                }
            )

    ship_package(documents.sparkSession)
    keyed_texts = documents.select(row_key().alias(ROW_KEY), "text")
    schema = f"{keyed_texts.select(ROW_KEY).schema.toDDL()}, hash long, line_numbers array<int>, sighting byte"
    return keyed_texts.mapInArrow(hash_batches, schema)


def merge_filters(partial_filters: pa.Table) -> pa.RecordBatch:
    """Merge (`word`, `once`, `twice`) rows by word. A bit set in `once` by two rows is also set in `twice`."""
    order = np.argsort(partial_filters["word"].to_numpy())
    word, once, twice = (
        partial_filters[name].to_numpy()[order] for name in ("word", "once", "twice")
    )
    stride = 1
    while (same_word := word[stride:] == word[:-stride]).any():
        previous_once = once[:-stride] * same_word
        previous_twice = twice[:-stride] * same_word
        twice[stride:] |= previous_twice | previous_once & once[stride:]
        once[stride:] |= previous_once
        stride *= 2
    is_last = np.diff(word, append=-1) != 0
    return pa.record_batch(
        {"word": word[is_last], "once": once[is_last], "twice": twice[is_last]}
    )


def _bloom_duplicate_mask(hashes: np.ndarray, bits_per_line: float) -> np.ndarray:
    """Build both filters and flag the hashes that pass the seen-twice filter. A hash's bits share one 64-bit word."""
    word_indices = (hashes >> 32) % (int(len(hashes) * bits_per_line / 64) + 1)
    masks = np.bitwise_or.reduce(
        [1 << (hashes >> 6 * i & 63) for i in range(_BITS_PER_HASH)]
    )
    filters = merge_filters(
        pa.table({"word": word_indices, "once": masks, "twice": np.zeros_like(masks)})
    )
    twice = filters["twice"].to_numpy()[
        np.searchsorted(filters["word"].to_numpy(), word_indices)
    ]
    return twice & masks == masks


def find_duplicate_candidates(hashes: DataFrame, bits_per_line: float) -> DataFrame:
    """Return the materialized `hashes` that pass the seen-twice filter: all duplicates and a few false positives.

    Rows with `sighting` 3 set no new bits and always pass. They skip the shuffle, so a hot key cannot skew a shard.
    """

    def filter_shard(shard: pa.Table) -> pa.Table:
        return shard.filter(
            _bloom_duplicate_mask(shard["hash"].to_numpy(), bits_per_line)
        ).drop_columns("shard")

    shard_id = pmod(xxhash64("hash"), lit(hashes.count() // _HASHES_PER_SHARD + 1))
    shards = hashes.where("sighting < 3").withColumn("shard", shard_id).groupBy("shard")
    return shards.applyInArrow(filter_shard, hashes.schema).union(
        hashes.where("sighting = 3")
    )


def _bucket_by_row_key(rows: DataFrame) -> DataFrame:
    """Store packed documents bucketed by `ROW_KEY`, so that later joins on that key do not shuffle them."""
    spark = rows.sparkSession
    folder = create_scratch_folder(rows.sparkSession, "rows")
    bucket_spec = BucketSpec(
        min(shuffle_partitions(spark), max_buckets(spark)), (ROW_KEY,)
    )
    bucket_spec.write(bucket_spec.arrange(rows), folder, "documents")
    return bucket_spec.read(
        spark, rows.schema.toNullable().toDDL(), folder, ["documents"]
    )


def _with_line_keys(candidate_lookup: LookupTable, rows: DataFrame) -> DataFrame:
    """Return `ROW_KEY`, `line_numbers` and the normalized line text (`key`) for each duplicate candidate."""

    def build_candidate(lines: Column, line_numbers: Column) -> Column:
        key = translate(
            btrim(lines[line_numbers[0]], lit(_WHITESPACE)),
            _UPPER_CASE,
            _UPPER_CASE.lower(),
        )
        return struct(line_numbers.alias("line_numbers"), key.alias("key"))

    candidates = bind(
        _split_lines("text"),
        lambda lines: transform(
            "wanted", lambda line_numbers: build_candidate(lines, line_numbers)
        ),
    )
    texts = rows.select(ROW_KEY, "document.text")
    return texts.join(candidate_lookup.hinted, ROW_KEY).select(
        ROW_KEY, inline(candidates)
    )


def dedup_lines(
    documents: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    bits_per_line: float = 16,
) -> DataFrame:
    """Return one row per input row: the original `document`, `n_lines`, sorted `dropped_lines` and `kept_text`.

    Texts are split on line feeds; an empty text is one empty line. A line's key is the line with ASCII whitespace
    trimmed and A-Z lowercased. If a key has at least `min_chars` code points and appears in at least `min_documents`
    documents, the one with the highest `doc_id` retains all its occurrences and the others drop them.

    Rows that share a `doc_id` count as one document. So do all rows with a null id, which ranks below every other id.
    """
    if min_documents < 2:
        raise ValueError("A repeated line is in at least two documents")
    hashes = materialize(hash_lines(documents, min_chars))
    by_document = find_duplicate_candidates(hashes, bits_per_line).groupBy(ROW_KEY)
    candidate_lookup = LookupTable.of(
        by_document.agg(collect_set("line_numbers").alias("wanted")), [ROW_KEY]
    )
    rows = (
        pack_documents(documents)
        if candidate_lookup.fits_broadcast
        else _bucket_by_row_key(pack_documents(documents))
    )
    candidates = materialize(_with_line_keys(candidate_lookup, rows))

    doc_id = col(ROW_KEY)["doc_id"]
    key_stats = candidates.groupBy("key").agg(
        count_distinct(struct(doc_id)).alias("n"), F.max(doc_id).alias("keeper")
    )
    duplicate_keys = LookupTable.of(
        key_stats.where(col("n") >= min_documents).drop("n"), ["key"]
    )
    lines_to_drop = (
        duplicate_keys.attach(candidates, spread_by=ROW_KEY)
        .where(~doc_id.eqNullSafe(col("keeper")))
        .groupBy(ROW_KEY)
        .agg(sort_array(flatten(collect_set("line_numbers"))).alias("dropped_lines"))
    )

    def join_kept_lines(lines: Column) -> Column:
        kept_line_numbers = array_except(
            sequence(lit(0), size(lines) - 1), "dropped_lines"
        )
        return array_join(
            transform(kept_line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    lines = _split_lines("document.text")
    is_unchanged = col("dropped_lines").isNull()
    return rows.join(
        LookupTable.of(lines_to_drop, [ROW_KEY]).hinted, ROW_KEY, "left"
    ).select(
        "document",
        size(lines).cast("long").alias("n_lines"),
        coalesce("dropped_lines", array()).alias("dropped_lines"),
        when(is_unchanged, text_or_empty("document.text"))
        .otherwise(bind(lines, join_kept_lines))
        .alias("kept_text"),
    )


def drop_repeated_lines(
    documents: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return all `documents` with `text` deduplicated by `dedup_lines`, updating `n_chars` if that column exists."""
    updated_document = col("document").withField("text", col("kept_text"))
    if "n_chars" in documents.columns:
        updated_document = updated_document.withField(
            "n_chars", length("kept_text").cast("long")
        )
    return (
        dedup_lines(documents, min_chars, min_documents)
        .select(updated_document.alias("document"))
        .select("document.*")
    )
