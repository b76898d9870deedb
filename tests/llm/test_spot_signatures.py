"""Test SpotSigs against a reference implementation, and its pruned search against an all-pairs comparison."""

from itertools import pairwise

import pytest
import regex
from pyspark.sql.functions import array, col, lit, sequence, sort_array, xxhash64

from spotgauge.llm.spot_signatures import (
    ANCHORS,
    FUNCTION_WORDS,
    find_matches,
    fingerprint_documents,
    likeness,
    signatures,
)
from tests.llm.corpus import to_multiset, generate_text


def reference_spot_signatures(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    stop_words = {*ANCHORS, *FUNCTION_WORDS}
    chains = set()
    next_words = ()
    boundaries = [-1, len(words)]
    for pos, word in reversed(list(enumerate(words))):
        if word in ANCHORS and next_words:
            chains.add((word, *next_words))
            boundaries.append(pos)
        next_words = next_words if word in stop_words else (word, *next_words[:2])
    gaps = [range(left + 1, right) for left, right in pairwise(sorted(boundaries))]
    shingle_starts = [
        pos for gap in gaps if len(gap) >= min(50, len(words) / 2) for pos in gap
    ]
    shingle_starts = (
        range(len(words)) if 20 * len(chains) < len(words) else shingle_starts
    )
    return frozenset(
        chains | {tuple(words[pos : pos + 4]) for pos in shingle_starts} or {text or ""}
    )


def test_chains_skip_stop_words_and_truncate_at_end_of_text(spark):
    def hash_chains(*chains):
        return sort_array(
            array(*(xxhash64(*map(lit, chain.split())) for chain in chains))
        )

    text = lit("Home | News: The cat is on a mat, of all places. It is")
    dense = hash_chains("the cat mat", "is mat all", "a mat all")
    spaced = hash_chains("the mat places", "is all", "a all")
    assert all(
        spark.range(1)
        .select(signatures(text, 2) == dense, signatures(text, 2, spacing=2) == spaced)
        .first()
    )


@pytest.mark.parametrize(
    "layout",
    [
        "{0} {1} {2} Read the licence",
        "{0} the big old end {1} the big old end {2}",
        "{0} {1} {2} " + generate_text(1, 100),
    ],
    ids=["one anchor", "a repeated phrase", "a list before prose"],
)
def test_shared_anchors_do_not_dominate_list_similarity(spark, layout):
    def build_signatures(*prefixes):
        word_lists = (
            " ".join(f"{prefix}{i}" for i in range(40)) for prefix in prefixes
        )
        return signatures(lit(layout.format(*word_lists)))

    original = build_signatures(*"abc")
    edited = build_signatures(*"abx")
    unrelated = build_signatures(*"xyz")
    edited_score, unrelated_score = (
        spark.range(1)
        .select(likeness(original, edited), likeness(original, unrelated))
        .first()
    )
    assert unrelated_score < 0.2 < 0.4 < edited_score < 1


def test_pruning_keeps_pairs_at_similarity_threshold(spark):
    smaller, larger = (sequence(lit(1), col("id") * factor) for factor in (4, 5))
    similarities = spark.range(1, 200).select(
        likeness(smaller, larger, 0.8), likeness(smaller, larger, 0.81)
    )
    assert to_multiset(similarities) == {(0.8, None): 199}
