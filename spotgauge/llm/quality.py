"""A quality classifier: a factorization machine over hashed words, structure statistics and metadata.

Each feature has a weight and a short latent vector, and the interaction of two features is the dot product of their
vectors. This lets the model learn, for example, that uppercase is harmless in a short text, without a weight for every
pair. MLlib trains it on a bounded sample of labelled documents; scoring is one pass over the corpus without a shuffle.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from operator import eq
from typing import Self
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spotgauge.llm.rows import deduplicate_by_key, text_or_empty, iter_utf8_texts
from spotgauge.shipping import ship_package
from spotgauge.sources.scratch import materialize

# Metadata derived from the text alone, so no other column has to be trusted: a size bucket and an all-ASCII flag.
TEXT_METADATA = (
    "floor(log(4, 1 + octet_length(coalesce(text, ''))))",
    "octet_length(text) <=> length(text)",
)

_STATISTICS = 13
_METADATA_SLOTS = 1 << 8
_WORD_SLOTS = 1 << 13
FEATURE_COUNT = _STATISTICS + _METADATA_SLOTS + _WORD_SLOTS
# The optimizer updates all weights at the same rate. Scaling down the many hashed features keeps them from overfitting
# to label noise.
_HASHED_FEATURE_VALUE = 0.1

_EXAMPLES_PER_STEP = 500
_SATURATED_LOG_ODDS = 20.0

_LOWER, _UPPER, _DIGIT, _BLANK, _STOP, _SYMBOL, _NON_ASCII = range(7)
_BYTE_CLASSES = np.full(256, _SYMBOL)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _LOWER
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = _UPPER
_BYTE_CLASSES[ord("0") : ord("9") + 1] = _DIGIT
_BYTE_CLASSES[list(b" \t\n\v\f\r")] = _BLANK
_BYTE_CLASSES[list(b".,;:'\"()-?")] = _STOP
_BYTE_CLASSES[128:] = _NON_ASCII


def _extract_structure_features(
    text: bytes, words: list[bytes], word_counts: Counter
) -> list[float]:
    """Return text statistics scaled to roughly [0, 1]. Square roots spread out small but informative ratios."""
    if not words:
        return [0.0] * (_STATISTICS - 1) + [1.0]
    class_ratios = np.bincount(
        _BYTE_CLASSES, np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    ) / len(text)
    lines = [line for line in text.split(b"\n") if line]
    num_trigrams = max(1, len(words) - 2)
    return [
        math.sqrt(class_ratios[_UPPER]),
        math.sqrt(class_ratios[_DIGIT]),
        math.sqrt(class_ratios[_STOP]),
        math.sqrt(class_ratios[_SYMBOL]),
        class_ratios[_LOWER] + class_ratios[_NON_ASCII],
        min(1.0, len(text) / len(words) / 20),
        len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        1 - max(1, len(set(zip(words, words[1:], words[2:])))) / num_trigrams,
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        math.log1p(len(words) / len(lines)) / 10,
        1 / math.sqrt(len(words)),
    ]


def features(
    text: bytes, metadata_slots: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a document's sparse feature vector as sorted indices and values. MLlib cannot handle explicit zeros."""
    words = text.lower().split()
    word_counts = Counter(words)
    word_slots = (
        np.fromiter(map(crc32, word_counts), np.int64, len(word_counts)) % _WORD_SLOTS
    )
    term_freqs = np.fromiter(word_counts.values(), float, len(word_counts)) / max(
        1, len(words)
    )
    metadata_slots = np.asarray(metadata_slots, np.int64)
    slots = [
        np.arange(_STATISTICS),
        _STATISTICS + metadata_slots,
        _STATISTICS + _METADATA_SLOTS + word_slots,
    ]
    values = [
        _extract_structure_features(text, words, word_counts),
        [_HASHED_FEATURE_VALUE] * len(metadata_slots),
        _HASHED_FEATURE_VALUE * term_freqs,
    ]
    indices, inverse = np.unique(np.concatenate(slots), return_inverse=True)
    sums = np.bincount(inverse, np.concatenate(values))
    return indices[sums != 0], sums[sums != 0]


def _metadata_slots(metadata: Sequence[str]) -> Column:
    hashes = (
        xxhash64(lit(index), expr(expression))
        for index, expression in enumerate(metadata)
    )
    return array(*(pmod(value, lit(_METADATA_SLOTS)) for value in hashes)).cast(
        "array<int>"
    )


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, metadata: Sequence[str], max_examples: int
) -> DataFrame:
    """Return `doc_id`, `label` and `features` for at most `max_examples` labelled documents, sampled by id hash."""
    schema = (
        StructType()
        .add("doc_id", "long")
        .add("label", "double")
        .add("features", VectorUDT())
    )
    arrow_schema = to_arrow_schema(schema)

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sparse_features = map(
                features, iter_utf8_texts(batch["text"]), batch["metadata"].to_pylist()
            )
            vectors = [
                (0, FEATURE_COUNT, indices.astype(np.int32), values)
                for indices, values in sparse_features
            ]
            yield pa.record_batch(
                [batch["doc_id"], batch["label"], vectors], schema=arrow_schema
            )

    doc_id = col("doc_id").cast("long").alias("doc_id")
    mean_labels = (
        labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy(doc_id)
        .agg(avg("label").alias("label"))
    )
    sample = (
        mean_labels.where("label IN (0, 1)")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = documents.select(
        doc_id,
        text_or_empty().alias("text"),
        _metadata_slots(metadata).alias("metadata"),
    )
    labelled = deduplicate_by_key(
        texts.join(broadcast(sample), "doc_id"), "doc_id", xxhash64("text", "metadata")
    )
    return labelled.mapInArrow(vectorize_batches, schema)


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorization machine. `metadata` holds per-row SQL expressions used as categorical features."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = TEXT_METADATA,
        max_examples: int = 10_000,
        factor_size: int = 4,
        max_iter: int = 60,
    ) -> Self:
        """Train on at most `max_examples` documents, using `labels` (`doc_id` and a `label` of 0 or 1).

        Null ids, null labels and documents with conflicting labels are excluded, and examples are deduplicated by
        `doc_id`. Unless both classes are present, the model is constant: it rejects everything if it saw only negative
        examples, and otherwise accepts everything.
        """
        ship_package(documents.sparkSession)
        examples = materialize(
            _sample_training_examples(documents, labels, metadata, max_examples)
        )
        num_examples, num_positive = examples.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        constant_model = cls(
            _SATURATED_LOG_ODDS,
            np.zeros(FEATURE_COUNT),
            np.zeros((FEATURE_COUNT, factor_size)),
            tuple(metadata),
        )
        if num_positive in (0, num_examples):
            return (
                constant_model
                if num_positive == num_examples
                else replace(constant_model, bias=-_SATURATED_LOG_ODDS)
            )
        # Mini-batches are too small to benefit from multiple tasks, and a fixed row order makes sampling deterministic.
        sorted_examples = examples.coalesce(1).sortWithinPartitions("doc_id")
        batch_fraction = min(1.0, _EXAMPLES_PER_STEP / num_examples)
        fm_model = FMClassifier(
            factorSize=factor_size,
            maxIter=max_iter,
            miniBatchFraction=batch_fraction,
            stepSize=0.1,
            regParam=0.002,
            seed=0,
        ).fit(sorted_examples)
        return cls(
            fm_model.intercept,
            fm_model.linear.toArray(),
            fm_model.factors.toArray(),
            tuple(metadata),
        )

    def probability(self, indices: np.ndarray, values: np.ndarray) -> float:
        """Return the positive-class probability for a sparse feature vector.

        Pairwise interactions are computed in linear time as (square of the sum - sum of the squares) / 2.
        """
        scaled_factors = self.factors[indices] * values[:, None]
        interactions = (
            np.square(scaled_factors.sum(axis=0)).sum()
            - np.square(scaled_factors).sum()
        ) / 2
        return (
            1
            + math.tanh((self.bias + self.weights[indices] @ values + interactions) / 2)
        ) / 2

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and a `score` from 0 (bad) to 1 (good) for every row, regardless of id or empty text."""
        ship_package(documents.sparkSession)
        return documents.select("doc_id", self._score().alias("score"))

    def keep_good(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Filter `documents` to the rows that score at least `threshold`."""
        ship_package(documents.sparkSession)
        return documents.where(self._score() >= threshold)

    def _score(self) -> Column:
        @arrow_udf("double")
        def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            vectors = map(features, iter_utf8_texts(texts), metadata.to_pylist())
            return pa.array(
                (self.probability(*vector) for vector in vectors), pa.float64()
            )

        return score(text_or_empty(), _metadata_slots(self.metadata))
