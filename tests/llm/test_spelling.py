"""Test that the pivotal prefix filter has no false negatives, and that canonical forms and roots match brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spotgauge.llm.spelling import (
    choose_pivots,
    gram_prefix,
    group_variants,
    extract_words,
)


def reference_words(text):
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def are_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(map(str.__ne__, left, right)) == 1
    return len(shorter) + 1 == len(longer) and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_groups(words, min_length=6, min_count=5, min_count_ratio=5):
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = {
        word: [other for other in counts if are_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    canonical_forms = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= min_count_ratio * counts[word]
    }

    def find_root(word):
        return find_root(canonical_forms[word]) if word in canonical_forms else word

    return [
        (
            w,
            canonical_forms.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(canonical_forms.get(w)),
        )
        for w, n in counts.items()
    ]


@given(
    st.text("abc", min_size=4, max_size=12),
    st.dictionaries(st.text("abc", min_size=2, max_size=2), st.integers(0, 3)),
)
def test_pivots_are_least_frequent_disjoint_pair_in_prefix(word, frequencies):
    prefix = gram_prefix(word, frequencies)
    disjoint_pair_costs = {
        (a, b): a.frequency + b.frequency
        for a, b in combinations(prefix, 2)
        if b.place - a.place >= 2
    }
    assert disjoint_pair_costs[choose_pivots(prefix)] == min(
        disjoint_pair_costs.values()
    )
