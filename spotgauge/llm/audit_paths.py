"""Minimum-cost edits that make a role sequence alternate, with ties broken lexicographically by prefix doubling.

A conversation segment is encoded as a string with one symbol per row: the role's initial (`s`, `u` or `a`, otherwise
`x`), in upper case if the row is truncated, or `FORCED_DELETE` if it must be deleted. A node is a position between rows
paired with the state of the repaired conversation, and each edge is an edit. A path's audit string is its sequence of
edit codes. Dynamic programming finds the edges on shortest paths. These are ranked by the first 1, 2, 4, ... codes of
their smallest audit string, using pointer jumping to track where each prefix ends. Many segments are batched into one
graph so that every step is vectorised.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# The last turn of the repaired conversation: none, system, user or assistant.
STATES = EMPTY, OPENED, ASKED, ANSWERED = range(4)
# Sentinel exit state for the final segment of a conversation.
CLOSED = -1
FORCED_DELETE = "-"

# Edit codes in lexicographic order. Stop comes first so that an audit string sorts before its extensions.
_EDIT_CODES = np.frombuffer(b" DIKR", np.uint8)
_STOP, DELETE, INSERT, KEEP, REROLE = range(len(_EDIT_CODES))
_DELETE_COST = 3
_INSERT_COST = 2
_REROLE_COST = 2
_TRUNCATION_COST = 1

# Indexed by state: the expected role's initial, the state after that role, and the cost of ending the conversation.
_EXPECTED_ROLE = np.frombuffer(b"uuau", np.uint8)
_NEXT_STATE = np.array([ASKED, ASKED, ANSWERED, ASKED])
_CLOSING_COSTS = _INSERT_COST * np.array([0, 2, 1, 0])
_MAX_CONSECUTIVE_INSERTS = 2


class Edits(NamedTuple):
    """Ordered edits as parallel arrays: segment index (`stretch`), edit kind, row in the segment and prior state."""

    stretch: np.ndarray
    kind: np.ndarray
    row: np.ndarray
    state: np.ndarray

    @property
    def letters(self) -> np.ndarray:
        return _EDIT_CODES[self.kind]


class EditGraph:
    """Finds the lexicographically smallest minimum-cost path from each entry state of a segment to its exit state."""

    def __init__(self, segments: Sequence[str], exit_states: np.ndarray):
        position_counts = np.array([len(segment) + 1 for segment in segments])
        ends = np.cumsum(position_counts) - 1
        self._entries = (ends + 1 - position_counts)[:, None] * len(STATES) + STATES
        costs, targets = _build_edges(
            f"{FORCED_DELETE.join(segments)}{FORCED_DELETE}".encode(), ends, exit_states
        )
        self._to_go = _compute_costs_to_go(
            costs,
            targets,
            np.repeat(ends, position_counts) - np.arange(position_counts.sum()),
        )
        is_optimal = (
            costs + self._to_go[targets] == self._to_go[:, None]
        ) & np.isfinite(self._to_go)[:, None]
        self._kinds, self._ranks, self._jumps = _rank_paths(is_optimal, targets)

    @property
    def costs(self) -> np.ndarray:
        """Minimum costs indexed by segment and entry state; infinite where the exit is unreachable."""
        return self._to_go[self._entries]

    @property
    def ranks(self) -> np.ndarray:
        """Lexicographic ranks of the audit strings, indexed by segment and entry state."""
        return self._ranks[self._entries]

    def edits(self, entry_states: np.ndarray) -> Edits:
        """Reconstruct the edit paths from `entry_states`. Each level of jump pointers doubles the nodes recovered."""
        segment_ids = np.arange(len(entry_states))
        steps = np.zeros(len(entry_states), int)
        nodes = self._entries[segment_ids, entry_states]
        for level, jump in enumerate(self._jumps):
            has_next = self._kinds[jump[nodes]] != _STOP
            segment_ids = np.append(segment_ids, segment_ids[has_next])
            steps = np.append(steps, steps[has_next] + (1 << level))
            nodes = np.append(nodes, jump[nodes[has_next]])
        order = np.lexsort([steps, segment_ids])
        segment_ids = segment_ids[order]
        nodes = nodes[order]
        return Edits(
            segment_ids,
            self._kinds[nodes],
            *np.divmod(nodes - self._entries[segment_ids, EMPTY], len(STATES)),
        )


def _build_edges(
    symbols: bytes, ends: np.ndarray, exit_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edge costs and target nodes, indexed by node and edit kind. Disallowed edits have infinite cost."""
    symbol, role = (
        np.frombuffer(text, np.uint8)[:, None] for text in (symbols, symbols.lower())
    )
    keep_cost = np.where(
        symbol == ord(FORCED_DELETE), np.inf, _TRUNCATION_COST * (symbol != role)
    )
    is_leading_system = (role == ord("s")) & np.equal(STATES, EMPTY)
    offsets = np.arange(len(symbols))[:, None] * len(STATES)
    next_offsets = offsets + len(STATES)
    edges = [
        (np.inf, offsets + STATES),
        (_DELETE_COST, next_offsets + STATES),
        (_INSERT_COST, offsets + _NEXT_STATE),
        (
            np.where(is_leading_system | (role == _EXPECTED_ROLE), keep_cost, np.inf),
            next_offsets + np.where(is_leading_system, OPENED, _NEXT_STATE),
        ),
        (_REROLE_COST + keep_cost, next_offsets + _NEXT_STATE),
    ]
    costs, targets = (
        np.stack(np.broadcast_arrays(*values), axis=2) for values in zip(*edges)
    )
    # Inserts at a boundary belong to the later segment, which keeps each segment's audit strings prefix-free.
    is_final = (exit_states == CLOSED)[:, None]
    costs[ends, :, DELETE] = np.inf
    costs[ends, :, INSERT] = np.where(is_final, _INSERT_COST, np.inf)
    costs[ends, :, _STOP] = np.where(
        np.where(is_final, _CLOSING_COSTS == 0, exit_states[:, None] == STATES),
        0,
        np.inf,
    )
    num_nodes = len(symbols) * len(STATES)
    return costs.reshape(num_nodes, -1), targets.reshape(num_nodes, -1) % num_nodes


def _compute_costs_to_go(
    costs: np.ndarray, targets: np.ndarray, remaining_rows: np.ndarray
) -> np.ndarray:
    """Compute the minimum cost from each node to its segment's exit in one backward pass over all segments."""
    costs_to_go = costs[:, _STOP].copy()
    nodes_by_position = np.arange(len(costs)).reshape(-1, len(STATES))
    for nodes in np.split(
        nodes_by_position[np.argsort(remaining_rows)],
        np.cumsum(np.bincount(remaining_rows))[:-1],
    ):
        edge_costs = costs[nodes]
        edge_targets = targets[nodes]
        for _ in range(1 + _MAX_CONSECUTIVE_INSERTS):
            costs_to_go[nodes] = (edge_costs + costs_to_go[edge_targets]).min(axis=2)
    return costs_to_go


def _rank_paths(
    is_optimal: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the first edit, rank and jump pointers (1, 2, 4, ... edits ahead) of each node's smallest audit string."""
    sources, kinds = np.nonzero(is_optimal)
    nodes, first_edges = np.unique(sources, return_index=True)
    num_edges = len(sources)
    best_edges = np.zeros(len(targets), int)
    jumps = []
    ranks, prefix_ends = kinds, targets[is_optimal]
    while True:
        best_edges[nodes] = (
            np.minimum.reduceat(ranks * num_edges + np.arange(num_edges), first_edges)
            % num_edges
        )
        next_edges = best_edges[prefix_ends]
        if (kinds[next_edges] == _STOP).all():
            return kinds[best_edges], ranks[best_edges], jumps
        jumps.append(prefix_ends[best_edges].astype(np.int32))
        ranks = np.unique(
            ranks * (ranks.max() + 1) + ranks[next_edges], return_inverse=True
        )[1]
        prefix_ends = prefix_ends[next_edges]


def find_boundary_states(costs: np.ndarray, ranks: np.ndarray) -> list[int]:
    """Return the segment boundary states on the lexicographically smallest minimum-cost path from `EMPTY` to `CLOSED`.

    Both arguments are indexed by segment, exit state and entry state.
    """
    suffix_costs = np.tile(_CLOSING_COSTS.astype(float), (len(costs), 1))
    for index in range(len(costs) - 1, 0, -1):
        suffix_costs[index - 1] = (costs[index] + suffix_costs[index][:, None]).min(
            axis=0
        )
    states = [EMPTY]
    for cost, rank, suffix_cost in zip(costs[:-1], ranks, suffix_costs):
        states.append(
            int(np.lexsort([rank[:, states[-1]], cost[:, states[-1]] + suffix_cost])[0])
        )
    return [*states, CLOSED]
