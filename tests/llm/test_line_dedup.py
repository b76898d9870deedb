"""Test line deduplication against an in-memory reference implementation."""

import re
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from spotgauge.llm.line_dedup import dedup_lines, merge_filters


def reference_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc_id, text, lang, source, _ in rows:
        deduped_text = "\n".join(
            line
            for line in (text or "").split("\n")
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        )
        yield doc_id, deduped_text, lang, source, len(deduped_text)


@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 255)), min_size=1))
def test_merge_filters_tracks_bits_set_once_and_twice(inserts):
    words, masks = zip(*inserts)
    for row in merge_filters(
        pa.table({"word": words, "once": masks, "twice": [0] * len(words)})
    ).to_pylist():
        counts = [
            sum(mask >> bit & 1 for word, mask in inserts if word == row["word"])
            for bit in range(8)
        ]
        assert [
            (row["once"] >> bit & 1) + (row["twice"] >> bit & 1) for bit in range(8)
        ] == [min(n, 2) for n in counts]
