"""Group spelling variants at edit distance 1 using the pivotal prefix filter (Deng, Li and Feng, 2014).

Bigrams are ordered by frequency in the vocabulary. A word's prefix is its three rarest bigrams, and its pivots are two
of those that do not overlap. A single edit cannot change both pivots, so for two words one edit apart, the one whose
prefix ends earlier has a pivot in the other's prefix, shifted by at most one position. Only these pairs are compared.

A small alphabet has few bigrams, so their posting lists would grow with the vocabulary. An edit also leaves one half
of a word unchanged, so each posting list is partitioned by that half. No matching pair is missed.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    lower,
    regexp_extract_all,
    right,
    sequence,
    stack,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spotgauge.functions.numeric import coalesce_zero
from spotgauge.operators.skew import LookupTable, task_count
from spotgauge.shipping import ship_package
from spotgauge.sources.scratch import materialize

MIN_LENGTH, MIN_COUNT, DOMINANCE = 6, 5, 5

_LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PREFIX_GRAMS, _PIVOTS = 3, 2
# Rank only the most frequent bigrams and treat the rest as unseen. Any consistent bigram order finds every pair.
_RANKED_BIGRAMS = 1 << 16
# Index lookups per word: 3 prefix grams x 2 word halves x 3 candidate lengths.
_PROBES_PER_WORD = 18

_SIGNATURE_SCHEMA = pa.schema(
    {
        "word": pa.string(),
        "n": pa.int64(),
        "prefix_end": pa.int64(),
        "pivots": pa.list_(pa.struct({"gram": pa.string(), "place": pa.int32()})),
        "prefix": pa.list_(
            pa.struct(
                {
                    "gram": pa.string(),
                    "first_place": pa.int32(),
                    "last_place": pa.int32(),
                }
            )
        ),
    }
)


class Bigram(NamedTuple):
    frequency: int
    text: str
    place: int


def gram_prefix(word: str, frequencies: Mapping[str, int]) -> list[Bigram]:
    """Return the word's three rarest bigrams and all repeats of them, ordered by position."""
    gram_texts = map(str.__add__, word, word[1:])
    grams = [(frequencies.get(text, 0), text) for text in gram_texts]
    cutoff = sorted(grams)[_PREFIX_GRAMS - 1]
    return [
        Bigram(*gram, position) for position, gram in enumerate(grams) if gram <= cutoff
    ]


def choose_pivots(prefix: Sequence[Bigram]) -> tuple[Bigram, ...]:
    """Return the two non-overlapping bigrams in `prefix` with the lowest total frequency.

    Uses dynamic programming: after k passes, `best[i]` holds the optimal choice of k among the first i bigrams, along
    with its total frequency.
    """
    best = [(0, ())] * (len(prefix) + 1)
    for _ in range(_PIVOTS):
        previous_best, best = best, [(math.inf, ())]
        for index, gram in enumerate(prefix):
            overlaps_previous = index > 0 and prefix[index - 1].place == gram.place - 1
            frequency, pivots = previous_best[index - overlaps_previous]
            best.append(min(best[-1], (frequency + gram.frequency, (*pivots, gram))))
    return best[-1][1]


def extract_words(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of at least `min_length` Latin-1 letters, with A-Z lowercased.

    A null text yields no words. All rows are processed, including those with a null or duplicate `doc_id`.
    """
    tokens = regexp_extract_all("text", lit(f"{_LETTER_PATTERN}{{{min_length},}}"), 0)
    token = col("run")
    # `translate` is slow, so apply it only to the few words that need it.
    word = when(token == lower(token), token).otherwise(
        translate(token, _UPPER_CASE, _UPPER_CASE.lower())
    )
    return documents.select("doc_id", explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def _build_signatures(vocabulary: DataFrame) -> DataFrame:
    spark = vocabulary.sparkSession
    word = col("word")
    word_positions = vocabulary.select(
        word, explode(sequence(lit(1), F.length(word) - 1)).alias("place")
    )
    gram_counts = word_positions.groupBy(
        substring(word, col("place"), 2).alias("gram")
    ).count()
    frequencies = dict(gram_counts.orderBy(desc("count"), "gram").take(_RANKED_BIGRAMS))

    def compute_signature(text: str) -> tuple:
        prefix = gram_prefix(text, frequencies)
        positions_by_gram = defaultdict(list)
        for gram in prefix:
            positions_by_gram[gram.text].append(gram.place)
        pivots = [(gram.text, gram.place) for gram in choose_pivots(prefix)]
        return (
            max(prefix).frequency,
            pivots,
            [
                (gram, positions[0], positions[-1])
                for gram, positions in positions_by_gram.items()
            ],
        )

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [
                    *batch.columns,
                    *zip(*map(compute_signature, batch["word"].to_pylist())),
                ],
                schema=_SIGNATURE_SCHEMA,
            )

    ship_package(spark)
    words = vocabulary.select("word", "n").repartition(
        task_count(spark, _PROBES_PER_WORD * vocabulary.count()), word
    )
    return materialize(
        words.mapInArrow(add_signatures, from_arrow_schema(_SIGNATURE_SCHEMA))
    )


def _posting_list_keys(length: Column) -> Column:
    """Return the two posting list keys of `gram`, for indexed words of `length` that start or end like `word`."""
    left_length = (length / 2).cast("int")
    halves = left("word", left_length), right("word", length - left_length)
    return explode(
        array(
            *(
                xxhash64("gram", length, lit(side), half)
                for side, half in enumerate(halves)
            )
        )
    )


def find_single_edit_pairs(vocabulary: DataFrame) -> DataFrame:
    """Return all word pairs at Levenshtein distance 1, measured in code points, as structs `one` and `other`.

    `vocabulary` must be materialized, with one row per `word` of at least four code points and its count `n`.
    """
    signatures = _build_signatures(vocabulary)
    length = F.length("word")
    pivots = signatures.select("word", "n", "prefix_end", inline("pivots"))
    inverted_index = pivots.select(
        _posting_list_keys(length).alias("list"), "word", "n", "prefix_end", "place"
    )
    probes = (
        signatures.select("word", "n", "prefix_end", inline("prefix"))
        .withColumn("growth", explode(lit([-1, 0, 1])))
        .withColumn("list", _posting_list_keys(length - col("growth")))
        .withColumnsRenamed(
            {"word": "probe", "n": "probe_n", "prefix_end": "probe_prefix_end"}
        )
    )
    # A pivot either keeps its position or shifts by the difference in word length.
    positions = col("place"), col("place") + col("growth")
    is_in_range = (greatest(*positions) >= col("first_place")) & (
        least(*positions) <= col("last_place")
    )
    is_candidate = (
        is_in_range
        & (col("prefix_end") <= col("probe_prefix_end"))
        & (col("word") != col("probe"))
    )
    pair = struct("word", "n"), struct(
        col("probe").alias("word"), col("probe_n").alias("n")
    )
    return (
        LookupTable.of(inverted_index, ["list"])
        .attach(probes, spread_by="probe")
        .where(is_candidate & (levenshtein("word", "probe", 1) == 1))
        .select(least(*pair).alias("one"), greatest(*pair).alias("other"))
        .distinct()
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve each `word` that has a `form` to the `root` of its chain, doubling the hops followed on each pass."""
    roots = forms.where(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    while True:
        next_roots = LookupTable.of(roots.toDF("root", "next_root"), ["root"])
        joined = materialize(next_roots.attach(roots, "left", spread_by="word"))
        if joined.where(col("next_root").isNotNull()).isEmpty():
            return joined.select("word", "root")
        roots = joined.select("word", coalesce("next_root", "root").alias("root"))


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    min_count_ratio: float = DOMINANCE,
) -> DataFrame:
    """Return the variant group of each `word` with at least `min_length` code points and `min_count` occurrences.

    `n` is the word's occurrence count and `n_near` is its number of neighbors at edit distance 1. `form` is the most
    frequent neighbor, with ties going to the first in code point order, provided that its count `form_n` is at least
    `min_count_ratio` times `n`; otherwise both are null. `root` is the end of the chain of forms and identifies the
    group. Null words are ignored, and empty input gives an empty result.
    """
    if min_length <= _PREFIX_GRAMS or min_count_ratio <= 1:
        raise ValueError(
            "Words need four code points for two pivots, and a form must be more frequent than its word"
        )
    word_counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    # A single predicate keeps the length filter from being pushed below the aggregation, so it runs once per word
    # instead of once per occurrence.
    vocabulary = materialize(
        word_counts.where(when(col("n") >= min_count, F.length("word")) >= min_length)
    )

    symmetric_pairs = stack(lit(2), "one", "other", "other", "one").alias("own", "near")
    neighbors = (
        find_single_edit_pairs(vocabulary).select(symmetric_pairs).groupBy("own.word")
    )
    top_neighbor = F.min(struct(-col("near.n"), "near"))["near"]
    is_dominant = col("best.n") >= min_count_ratio * col("n")
    form_columns = {
        "form": when(is_dominant, col("best.word")),
        "form_n": when(is_dominant, col("best.n")),
    }
    with_neighbors = vocabulary.join(
        neighbors.agg(count("*").alias("n_near"), top_neighbor.alias("best")),
        "word",
        "left",
    )
    forms = materialize(with_neighbors.withColumns(form_columns).drop("best"))
    return forms.join(_resolve_roots(forms), "word", "left").select(
        "word",
        "form",
        coalesce("root", "word").alias("root"),
        "n",
        coalesce_zero("n_near").alias("n_near"),
        "form_n",
    )
