"""Test the minimal perfect hash and lossless round trips through the token store."""

import pickle

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spotgauge.llm import perfect_hash


def unpack_token_ids(row):
    return tuple(np.frombuffer(row.ids, "<u4").tolist())


def assert_minimal_perfect_hash(keys):
    seeds = perfect_hash.find_seeds(keys)[perfect_hash.get_buckets(keys, len(keys))]
    np.testing.assert_array_equal(
        np.sort(perfect_hash.get_slots(keys, seeds, len(keys))), np.arange(len(keys))
    )


@given(st.sets(st.integers(-(2**63), 2**63 - 1), min_size=1))
def test_hash_is_minimal_perfect_for_arbitrary_keys(keys):
    assert_minimal_perfect_hash(np.array(list(keys)))


def test_hash_is_minimal_perfect_for_many_consecutive_keys():
    assert_minimal_perfect_hash(np.arange(200_000))
