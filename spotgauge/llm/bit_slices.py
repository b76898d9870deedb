"""Bit-sliced Hamming distance search, comparing one fingerprint with 64 others at a time.

Each block of 64 fingerprints is transposed into bit planes: plane b is a word holding bit b of every fingerprint. One
XOR compares a bit across the block, and the 64 distances accumulate in carry-save counters, one word per binary digit.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

_LANES = 64
_ALL_LANES = np.uint64(2**_LANES - 1)
_PLANES_BETWEEN_CHECKS = 8
_COMPARISON_BATCH_SIZE = 1 << 15


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, _LANES)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into planes indexed by `[bit, block]`; lane i of a block is its i-th fingerprint."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % _LANES)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        np.uint64
    )


def _low_lane_mask(count: np.ndarray) -> np.ndarray:
    partial_mask = (
        np.uint64(1) << count.clip(0, _LANES - 1).astype(np.uint64)
    ) - np.uint64(1)
    return np.where(count >= _LANES, _ALL_LANES, partial_mask)


def _match_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of its block and return each match's comparison index and lane."""
    comparisons = np.arange(len(queries))
    num_digits = max(1, radius.bit_length())
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    bias = 2**num_digits - 1 - radius
    counters = [
        np.full(len(queries), _ALL_LANES if bias >> digit & 1 else 0, np.uint64)
        for digit in range(num_digits)
    ]
    for bit in range(0, len(planes), 2):
        first_diff, second_diff = (
            planes[plane][blocks] ^ -(queries >> plane & 1) for plane in (bit, bit + 1)
        )
        partial_sum = first_diff ^ second_diff
        carry = first_diff & second_diff | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for digit in range(1, num_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            comparisons, queries, blocks, lane_masks = (
                comparisons[active],
                queries[active],
                blocks[active],
                lane_masks[active],
            )
            counters = [counter[active] for counter in counters]
    matched, lane = np.nonzero(_unpack_bits(lane_masks))
    return comparisons[matched], lane


def find_hamming_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs i < j < `ends[i]` whose fingerprints differ in at most `radius` bits."""
    planes = to_bit_planes(fingerprints)
    indices = np.arange(len(fingerprints))
    first_blocks = (indices + 1) // _LANES
    block_counts = np.where(
        ends > indices + 1, (ends - 1) // _LANES - first_blocks + 1, 0
    )
    offsets = np.cumsum(block_counts) - block_counts
    batch_starts = np.unique(offsets // _COMPARISON_BATCH_SIZE, return_index=True)[1]
    for start, end in pairwise([*batch_starts, len(indices)]):
        query_indices = np.repeat(indices[start:end], block_counts[start:end])
        blocks = (
            first_blocks[query_indices]
            + np.arange(len(query_indices))
            - (offsets[query_indices] - offsets[start])
        )
        lane_masks = _low_lane_mask(
            ends[query_indices] - blocks * _LANES
        ) & ~_low_lane_mask(query_indices + 1 - blocks * _LANES)
        matched, lane = _match_within_radius(
            planes, fingerprints[query_indices], blocks, lane_masks, radius
        )
        yield query_indices[matched], blocks[matched] * _LANES + lane
