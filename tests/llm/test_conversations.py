"""Test that conversation repairs match a brute-force search for any segmentation. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spotgauge.llm.audit_paths import (
    CLOSED,
    EMPTY,
    STATES,
    EditGraph,
    find_boundary_states,
)
from spotgauge.llm.conversations import FAULTS

ROLES = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "User", "agent", "", None]
TEXTS = [
    "Hello.",
    "Why?",
    "No!\r\n",
    "And then",
    "Two.\nlines",
    " \t",
    "",
    None,
    "Fin. ",
]
symbols = st.text("suaxSUAX-", min_size=1, max_size=5)


def brute_force_min_cost_edits(segment):
    """Find the minimum-cost repair by trying every edit per row, with up to two insertions before it and at the end."""
    inserts = [
        (2 * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    candidates = inserts
    for symbol in segment:
        penalty = symbol.isupper()
        keep_or_relabel = (
            []
            if symbol == "-"
            else [
                (penalty, "K", symbol.lower()),
                (2 + penalty, "R", "u"),
                (2 + penalty, "R", "a"),
            ]
        )
        extended = (
            zip(*parts)
            for parts in product(candidates, [(3, "D", ""), *keep_or_relabel], inserts)
        )
        repairs = (
            (sum(costs), "".join(audits), "".join(roles))
            for costs, audits, roles in extended
        )
        candidates = [
            repair
            for repair in repairs
            if repair[0] <= 3 * len(segment) and re.fullmatch("s?(ua)*u?", repair[2])
        ]
    return min(
        repair[:2] for repair in candidates if re.fullmatch("(s?(ua)+)?", repair[2])
    )


def solve_edits(segments, states):
    graph = EditGraph(segments, np.array(states[1:]))
    cost = graph.costs[np.arange(len(segments)), states[:-1]].sum()
    return cost, graph.edits(np.array(states[:-1])).letters.tobytes().decode()


def reference_repair(rows):
    """Return one conversation's report and repaired turns, using dynamic programming over the last role."""
    rows = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    )
    faults, seen, best_by_role = [], set(), {"": (0, "", ())}
    next_role = {"": "user", "s": "user", "u": "assistant", "a": "user"}

    def expand_with_inserts(repairs):
        for last_role, (cost, audit, turns) in repairs.items():
            for _ in range(3):
                yield last_role, cost, audit, turns
                last_role, cost, audit, turns = (
                    next_role[last_role][0],
                    cost + 2,
                    f"{audit}I",
                    (*turns, (next_role[last_role], "", None)),
                )

    for _, turn, role, text in rows:
        trimmed = text.rstrip(" \t\n\v\f\r")
        fault = [
            not trimmed,
            (role, text) in seen,
            trimmed[-1:] not in ".!?",
            True,
        ].index(True)
        seen.add((role, text))
        faults.append(fault)
        candidates = defaultdict(list)
        for last_role, cost, audit, turns in expand_with_inserts(best_by_role):
            candidates[last_role].append((cost + 3, f"{audit}D", turns))
            if fault >= 2:
                candidates[next_role[last_role][0]].append(
                    (
                        cost + 2 + (fault == 2),
                        f"{audit}R",
                        (*turns, (next_role[last_role], text, turn)),
                    )
                )
                if role[:1] == next_role[last_role][0] or (role[:1], last_role) == (
                    "s",
                    "",
                ):
                    candidates[role[0]].append(
                        (cost + (fault == 2), f"{audit}K", (*turns, (role, text, turn)))
                    )
        best_by_role = {
            last_role: min(repairs) for last_role, repairs in candidates.items()
        }
    cost, audit, turns = min(
        repair
        for last_role, *repair in expand_with_inserts(best_by_role)
        if last_role in ("", "a")
    )
    turn_numbers = {row[1] for row in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    digest = hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text, _ in turns).encode()
    ).hexdigest()
    return (
        gaps,
        *map(faults.count, range(len(FAULTS))),
        invalid_transitions,
        cost,
        audit,
        digest,
    ), turns


def make_chat_rows():
    rng, rows = random.Random(3), []
    for conv_id, length in [
        (None, 300),
        (-1, 700),
        *((i, rng.randint(1, 9)) for i in range(200)),
    ]:
        for turn in range(length):
            turn_number = rng.choice([turn] * 8 + [turn // 2, turn + 3, None])
            rows.append(
                (
                    conv_id,
                    turn_number,
                    rng.choice(ROLES),
                    rng.choice(TEXTS + [f"Turn {turn}."] * 9),
                )
            )
    unnumbered = [
        (900, None, ROLES[n % 8], f"Line {n}" + "." * (n % 2)) for n in range(400)
    ]
    return [
        *rows,
        *rows[::17],
        *unnumbered,
        (901, 5, "user", "long " * 200_000),
        (902, 0, "user", " "),
    ]


@given(symbols)
def test_selects_lexicographically_smallest_min_cost_edits(segment):
    assert solve_edits([segment], [EMPTY, CLOSED]) == brute_force_min_cost_edits(
        segment
    )


@given(st.lists(symbols, min_size=1, max_size=6))
def test_segmented_edit_path_matches_unsegmented(segments):
    graphs = [
        EditGraph([segment] * len(STATES), np.array(STATES)) for segment in segments
    ]
    states = find_boundary_states(
        np.array([graph.costs for graph in graphs]),
        np.array([graph.ranks for graph in graphs]),
    )
    assert solve_edits(segments, states) == solve_edits(
        ["".join(segments)], [EMPTY, CLOSED]
    )
