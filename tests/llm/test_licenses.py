"""Test the seed-based licence search against brute-force edit distance. The misspelt notices are synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from spotgauge.llm.licenses import NOTICES, NoticeFinder, scan_licenses

FINDER = NoticeFinder(NOTICES)
EDITS = st.lists(
    st.tuples(
        st.integers(0, 60), st.integers(0, 1), st.sampled_from(["", "x", "é", " "])
    ),
    max_size=5,
)


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@settings(max_examples=500)
@given(
    st.sampled_from(NOTICES),
    EDITS,
    st.sampled_from(["", "a ", "see the "]),
    st.sampled_from(["", " 2", ". More"]),
)
def test_notice_matches_iff_a_span_is_within_max_edits(notice, edits, prefix, suffix):
    phrase = notice.phrase
    for pos, num_deleted, inserted in edits:
        pos %= len(phrase) + 1
        phrase = phrase[:pos] + inserted + phrase[pos + num_deleted :]
    words = split_words(prefix + phrase + suffix)
    spans = [
        " ".join(words[start:end])
        for end in range(len(words) + 1)
        for start in range(end)
    ]
    min_distance = min(
        (edit_distance(span, notice.phrase) for span in spans), default=99
    )
    _, findings = FINDER.scan((prefix + phrase + suffix).encode())
    edit_counts = [
        edit_count
        for _, matched_phrase, edit_count, *_ in findings
        if matched_phrase == notice.phrase
    ]
    assert edit_counts == ([min_distance] if min_distance <= notice.max_edits else [])
