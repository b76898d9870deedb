"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A word is a run of letters and marks, lowercased and padded with a space on each side. Its n-grams are all substrings of
one to three characters, except a single space. A profile ranks the most frequent n-grams, breaking ties by code point.
Each text is assigned the language whose profile has the smallest out-of-place distance from its own n-grams.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from spotgauge.shipping import ship_package
from spotgauge.sources.files import Location

UNDETERMINED = "und"

# All letters are in the first four Unicode planes, so an n-gram and its text index can be packed into one integer.
_CHAR_BITS = 18
_GRAM_BITS = 3 * _CHAR_BITS
_TEXTS_PER_BATCH = 1 << (63 - _GRAM_BITS)
_CHARS_PER_CHUNK = 1 << 16
_SPACE = ord(" ")


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    characters = map(chr, range(1 << _CHAR_BITS))
    return np.array(
        [
            ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE
            for char in characters
        ]
    )


def _encode_ngram(gram: str) -> int:
    first, second, third = map(ord, gram.ljust(3, "\0"))
    return (first << _CHAR_BITS | second) << _CHAR_BITS | third


def _decode_ngram(code: int) -> str:
    return "".join(
        chr((code >> position * _CHAR_BITS) % (1 << _CHAR_BITS))
        for position in (2, 1, 0)
    ).rstrip("\0")


def _count_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted (text index, encoded n-gram, count) arrays. Texts are processed in chunks to bound memory use."""
    joined, chunk_counts = f" {' '.join(texts)}  ", []
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    for start in range(0, offsets[-1], _CHARS_PER_CHUNK):
        code_points = np.frombuffer(
            joined[start : start + _CHARS_PER_CHUNK + 2].encode("utf-32-le"), "<u4"
        )
        chars = _build_case_fold_table().take(code_points, mode="clip")
        text_index_bits = np.repeat(
            np.arange(len(texts)) << _GRAM_BITS,
            np.diff(offsets.clip(start, start + _CHARS_PER_CHUNK)),
        )
        unigrams = text_index_bits | chars[:-2] << 2 * _CHAR_BITS
        bigrams = unigrams | chars[1:-1] << _CHAR_BITS
        in_word = chars[:-2] != _SPACE
        next_in_word = chars[1:-1] != _SPACE
        ngrams = [
            unigrams[in_word],
            bigrams[in_word | next_in_word],
            (bigrams | chars[2:])[next_in_word],
        ]
        chunk_counts.append(np.unique(np.concatenate(ngrams), return_counts=True))
    keys, counts = map(np.concatenate, zip(*chunk_counts))
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    keys = keys[order[group_starts]]
    return (
        keys >> _GRAM_BITS,
        keys & (1 << _GRAM_BITS) - 1,
        np.add.reduceat(counts[order], group_starts),
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts_by_language = defaultdict(list)
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            _, ngrams, counts = _count_ngrams([" ".join(texts)])
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": ngrams,
                    "count": counts,
                }
            )


@dataclass(frozen=True)
class LanguageProfiles:
    """Each language's n-grams ranked by frequency. An n-gram missing from a profile incurs a penalty of `size`."""

    grams: dict[str, list[str]]
    size: int

    @classmethod
    def fit(
        cls, training_data: DataFrame, size: int = 1000, max_languages: int = 1000
    ) -> Self:
        """Fit profiles on all rows with a non-null `lang` and `text`. Duplicate rows are counted each time.

        Counts are pre-aggregated before the shuffle, so a dominant language causes no skew. Only the profiles are
        collected, and more than `max_languages` raises `ValueError`. Languages whose texts have no words are omitted.
        """
        ship_package(training_data.sparkSession)
        texts = training_data.select("lang", "text").dropna()
        counts = texts.mapInArrow(
            _count_by_language, "lang string, gram long, count long"
        )
        rank = row_number().over(
            Window.partitionBy("lang").orderBy(desc("count"), "gram")
        )
        profiles = (
            counts.groupBy("lang", "gram")
            .agg(F.sum("count").alias("count"))
            .withColumn("rank", rank)
            .where(col("rank") <= size)
            .groupBy("lang")
            .agg(sort_array(collect_list(struct("rank", "gram")))["gram"])
            .take(max_languages + 1)
        )
        if len(profiles) > max_languages:
            raise ValueError(f"The labels name more than {max_languages} languages")
        return cls(
            {
                language: list(map(_decode_ngram, codes))
                for language, codes in sorted(profiles)
            },
            size,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the profiles to a new JSON file."""
        Location(spark, path).create_json({"grams": self.grams, "size": self.size})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**Location(spark, path).read_json())

    def identify(self, documents: DataFrame, max_ngrams: int = 300) -> DataFrame:
        """Return one row per input row, regardless of its id: `doc_id`, `lang_pred`, `score` and `distance`.

        Compares the `max_ngrams` most frequent n-grams of the full text. `distance` is the out-of-place distance to the
        nearest profile, from 0 to 1. `score` is the relative margin over the second-nearest profile, or over an empty
        profile if there is no other. Ties go to the first language by name, with score 0.

        A text that is null or has no letters is `UNDETERMINED`, with score 0 and distance 1. The same applies to every
        text if there are no profiles.
        """
        languages = np.array([*sorted(self.grams), UNDETERMINED], object)
        size = self.size
        profiles = [
            np.array(list(map(_encode_ngram, self.grams[language])))
            for language in languages[:-1]
        ]

        def identify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_indices in batched(range(len(batch)), _TEXTS_PER_BATCH):
                    rows = batch.slice(row_indices[0], len(row_indices))
                    texts = rows["text"].fill_null("").to_pylist()
                    has_letter = np.array(
                        [any(map(str.isalpha, text)) for text in texts]
                    )
                    distances = np.where(
                        has_letter,
                        _compute_profile_distances(texts, profiles, size, max_ngrams),
                        1,
                    )
                    nearest = np.where(has_letter, distances.argmin(axis=0), -1)
                    best, second_best = np.sort(distances, axis=0)[:2]
                    score = 1 - np.divide(
                        best,
                        second_best,
                        out=np.ones(len(texts)),
                        where=second_best > 0,
                    )
                    predictions = {
                        "lang_pred": languages[nearest],
                        "score": score,
                        "distance": best,
                    }
                    yield pa.record_batch({"doc_id": rows["doc_id"]} | predictions)

        ship_package(documents.sparkSession)
        inputs = documents.select(col("doc_id").cast("long"), "text")
        return inputs.mapInArrow(
            identify_batches,
            "doc_id long, lang_pred string, score double, distance double",
        )


def _compute_profile_distances(
    texts: list[str], profiles: list[np.ndarray], size: int, max_ngrams: int
) -> np.ndarray:
    """Compute every text's out-of-place distance to each profile, followed by two rows of ones for empty profiles."""
    text_indices, ngrams, counts = _count_ngrams(texts)
    frequency_order = np.argsort((text_indices << _GRAM_BITS) - counts, kind="stable")
    ngrams_per_text = np.bincount(text_indices, minlength=len(texts))
    ranks = np.arange(len(text_indices)) - np.repeat(
        np.cumsum(ngrams_per_text) - ngrams_per_text, ngrams_per_text
    )
    top_indices = np.flatnonzero(ranks < max_ngrams)
    unique_ngrams, inverse_indices = np.unique(
        ngrams[frequency_order[top_indices]], return_inverse=True
    )
    text_indices = text_indices[top_indices]
    ranks = ranks[top_indices]
    distances = np.ones((len(profiles) + 2, len(texts)))
    for distance, profile in zip(distances, profiles):
        _, matched_indices, matched_ranks = np.intersect1d(
            unique_ngrams, profile, assume_unique=True, return_indices=True
        )
        profile_ranks = np.full(len(unique_ngrams), size + max_ngrams)
        profile_ranks[matched_indices] = matched_ranks
        displacements = np.bincount(
            text_indices,
            np.minimum(np.abs(profile_ranks[inverse_indices] - ranks), size),
            len(texts),
        )
        np.divide(
            displacements,
            size * np.minimum(ngrams_per_text, max_ngrams),
            out=distance,
            where=ngrams_per_text > 0,
        )
    return distances
