"""Test SimHash fingerprints, bit-sliced Hamming distances, buckets and connected components against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from spotgauge.llm.bit_slices import find_hamming_pairs
from spotgauge.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from spotgauge.llm.tables import DOCUMENTS
from spotgauge.session import session_options
from tests.compare import get_query_plan
from tests.llm.corpus import LARGE_DATA_CONF, odd_rows


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[pos : pos + 3]) for pos in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def generate_clustered_fingerprints(seed, count, num_clusters=3):
    rng = random.Random(seed)
    centroids = [rng.getrandbits(64) for _ in range(num_clusters)]
    return [
        rng.choice(centroids)
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(count)
    ]


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if roots[edge[0]] != roots[edge[1]]
    ]:
        for left, right in unmerged_edges:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return roots


def cluster_fingerprints(fingerprints):
    return find_component_roots(
        fingerprints,
        [pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 3],
    )


@given(
    st.lists(
        st.sampled_from(["a", "B", "É", " ", "\n", "\v", "\x1c", " ", "word "])
    ).map("".join)
)
def test_simhash_matches_reference(text):
    assert simhash(text.encode(), 3) == reference_simhash(text)


@settings(max_examples=40)
@given(
    st.integers(0, 1000), st.integers(0, 200), st.integers(0, 9), st.integers(1, 200)
)
def test_hamming_pairs_match_brute_force_within_each_bucket(
    seed, count, radius, bucket_size
):
    fingerprints = generate_clustered_fingerprints(seed, count)
    bucket_ends = np.minimum((np.arange(count) // bucket_size + 1) * bucket_size, count)
    actual = [
        pair
        for batch in find_hamming_pairs(
            np.array(fingerprints, np.uint64), bucket_ends, radius
        )
        for pair in zip(*batch)
    ]
    pairs = combinations(range(count), 2)
    assert sorted(actual) == [
        (i, j)
        for i, j in pairs
        if j < bucket_ends[i] and distance(fingerprints[i], fingerprints[j]) <= radius
    ]


@pytest.fixture(scope="module")
def judged():
    """Return each edge-case row with its fingerprint and its cluster's canonical row."""
    rows = [
        (row, reference_simhash(row[1]))
        for row in sorted(odd_rows(), key=lambda row: (row[0] is None, row[0]))
    ]
    roots = cluster_fingerprints({fingerprint for _, fingerprint in rows})
    canonical_rows = {}
    return [
        (row, fingerprint, canonical_rows.setdefault(roots[fingerprint], row))
        for row, fingerprint in rows
    ]


def test_drop_near_duplicates_shuffles_retained_documents_once(spark, small_dir):
    with session_options(spark, LARGE_DATA_CONF):
        plan = get_query_plan(drop_near_duplicates(DOCUMENTS.load(spark, small_dir)))
    assert len(re.findall(r"Exchange\nInput .*document#", plan)) == 1
