"""Detect short license notices with fuzzy matching that tolerates misspellings.

A notice that allows k edits is split into k + 1 seeds, so every match contains at least one seed exactly. A single
Aho-Corasick pass finds all seeds, and the slower fuzzy matching of `regex` runs only on a small window around each hit.
Texts are scanned within their existing partitions, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    lit,
    sort_array,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spotgauge.llm.rows import iter_utf8_texts
from spotgauge.shipping import ship_package

_WORD_PATTERN = regex.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_NUMERIC_FIELDS = ("edits", "word", "start", "end")
_FINDING_TYPE = pa.struct(
    [
        ("label", pa.string()),
        ("phrase", pa.string()),
        *((name, pa.int64()) for name in _NUMERIC_FIELDS),
    ]
)
_SCAN_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("findings", pa.list_(_FINDING_TYPE)),
    ]
)


@dataclass(frozen=True)
class Notice:
    """A `phrase` of lowercase words separated by single spaces, matched with up to `max_edits` character edits."""

    label: str
    phrase: str
    max_edits: int = 0


# The names of the four most common licenses.
LICENSE_NAMES = (
    Notice("gpl", "gnu general public license", 3),
    Notice("apache", "apache license", 1),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license", 1),
)

# Additional license names and characteristic boilerplate. Phrases prone to false positives allow fewer edits.
NOTICES = (
    *LICENSE_NAMES,
    Notice("agpl", "gnu affero general public license", 2),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("gfdl", "gnu free documentation license", 3),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("bsd", "bsd license"),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc0", "cc0 1 0"),
    Notice("public-domain", "released into the public domain", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
)


class NoticeFinder:
    """Finds candidate notices by exact seed search and verifies them with fuzzy patterns."""

    def __init__(self, notices: Sequence[Notice]):
        self._notices = notices
        self._patterns = [
            regex.compile(
                rf" (?! )((?:{regex.escape(notice.phrase)}){{e<={notice.max_edits}}})(?<! ) ",
                regex.BESTMATCH,
            )
            for notice in notices
        ]
        locations_by_seed = defaultdict(list)
        for notice_index, notice in enumerate(notices):
            # The surrounding spaces must match exactly, so they make the outer seeds more selective at no cost.
            padded, num_seeds = f" {notice.phrase} ", notice.max_edits + 1
            for start, end in pairwise(
                len(padded) * i // num_seeds for i in range(num_seeds + 1)
            ):
                locations_by_seed[padded[start:end]].append((notice_index, end - 1))
        self._seeds = ahocorasick.Automaton()
        for seed, locations in locations_by_seed.items():
            self._seeds.add_word(seed, locations)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the text's word count and its findings, ordered by position."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        normalized_text = b" ".join([b"", *words, b""]).decode(errors="replace")
        matches = self._verified(normalized_text)
        spans = (
            [
                word.span()
                for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))
            ]
            if matches
            else []
        )
        findings, first_word, previous_start = [], 0, 1
        for start, end, notice_index, edits in matches:
            first_word = first_word + normalized_text.count(" ", previous_start, start)
            previous_start = start
            last_word = first_word + normalized_text.count(" ", start, end)
            notice = self._notices[notice_index]
            findings.append(
                (
                    notice.label,
                    notice.phrase,
                    edits,
                    first_word,
                    spans[first_word][0],
                    spans[last_word][1],
                )
            )
        return len(words), findings

    def _verified(self, normalized_text: str) -> list[tuple[int, int, int, int]]:
        """Return sorted (start, end, notice index, edits), resolving overlaps of the same notice by fewest edits."""
        hits = self._seeds.iter(normalized_text) if self._notices else ()
        matches = []
        for notice_index, expected_start in sorted(
            {
                (notice_index, hit_end - offset)
                for hit_end, locations in hits
                for notice_index, offset in locations
            }
        ):
            max_edits = self._notices[notice_index].max_edits
            length = len(self._notices[notice_index].phrase) + 2
            fuzzy_match = self._patterns[notice_index].search(
                normalized_text,
                max(0, expected_start - max_edits),
                max(0, expected_start + length + max_edits),
            )
            if not fuzzy_match:
                continue
            match = (*fuzzy_match.span(1), notice_index, sum(fuzzy_match.fuzzy_counts))
            if (
                not matches
                or matches[-1][2] != notice_index
                or matches[-1][1] <= match[0]
            ):
                matches.append(match)
            elif match[3] < matches[-1][3]:
                matches[-1] = match
        return sorted(matches)


def scan_licenses(
    documents: DataFrame, notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Return one row per input row, regardless of its id: `doc_id`, `n_words`, `findings`, sorted `labels` and `score`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Notices match whole words
    only. Each finding has the notice's `label` and `phrase`, the number of `edits`, the index of its first `word`, and
    its span from `start` to `end` (exclusive) in code points of the original text. The score is the maximum of
    1 - edits / phrase length over all findings, or 0 if there are none, as for an empty text.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices)
        for batch in batches:
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    *zip(*map(finder.scan, iter_utf8_texts(batch["text"]))),
                ],
                schema=_SCAN_SCHEMA,
            )

    ship_package(documents.sparkSession)
    scanned = documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        scan_batches, from_arrow_schema(_SCAN_SCHEMA)
    )
    similarities = transform(
        "findings", lambda finding: 1 - finding["edits"] / F.length(finding["phrase"])
    )
    labels = sort_array(array_distinct("findings.label"))
    return scanned.withColumns(
        {"labels": labels, "score": coalesce(array_max(similarities), lit(0.0))}
    )
