"""Test running totals, mixing targets and fair queuing against sequential reference implementations."""

import random
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from spotgauge.llm.mixing import MixConfig, count_sampled_words
from spotgauge.llm.ordering import RangeBounds
from spotgauge.session import session_options

SOURCES = {"B": 300, "a": 20, "b": 200, "é": 150, "": 5, "😀": 90, None: 100}


@pytest.fixture(scope="module", autouse=True)
def many_ranges(spark):
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = [source for source, count in SOURCES.items() for _ in range(count)]
    return [
        (doc_id, "w " * rng.randrange(1, 20), "en", source, None)
        for doc_id, source in enumerate(sources)
    ]


def count_words(row):
    return len((row[1] or "").encode().split())


def compute_redistributed_targets(rows):
    word_counts = Counter()
    for row in rows:
        word_counts[row[3]] += count_words(row)
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (1.5 * word_counts.total() - sum(capped.values())) / sum(
            weights[name] for name in word_counts if name not in capped
        )
        targets = {
            source: capped.get(source, words_per_weight * weights[source])
            for source in word_counts
        }
        if not (
            newly_capped := {
                source: 2 * count
                for source, count in word_counts.items()
                if targets[source] > 2 * count
            }
        ):
            return targets
        capped |= newly_capped


def test_ranges_are_balanced_and_bounded_by_existing_keys(spark):
    keys = spark.range(5000).select((col("id") * col("id")).alias("key"))
    ranges = RangeBounds.choose(keys, "key", lit(1), least_weight=1, most_ranges=10)
    assignments = keys.select("key", ranges.number).collect()
    upper_bounds = keys.select(ranges.ends).first()[0]
    assert all(
        range_id == bisect_left(upper_bounds, key) for key, range_id in assignments
    )
    assert (
        set(upper_bounds) <= {key for key, _ in assignments}
        and upper_bounds[-1] == 4999**2
    )
    assert (
        len(upper_bounds) == ranges.count
        and max(Counter(range_id for _, range_id in assignments).values()) < 1000
    )
