"""Minimal perfect hashing with hash-and-displace: maps n distinct keys to slots 0 to n - 1 with one lookup per key.

Keys are hashed into buckets of about two keys each. Each bucket stores one integer: a seed that maps all its keys to
free slots or, for a single-key bucket, the bitwise complement of the key's slot.
"""

import numpy as np

SEED_TYPE = np.dtype("<i4")

# The increment and multipliers of the SplitMix64 generator.
_INCREMENT, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def hash_keys(keys: np.ndarray, seeds: np.ndarray | int = 0) -> np.ndarray:
    """Return a 64-bit hash of each key. For a given seed, distinct keys never collide."""
    value = (
        keys.astype(np.uint64)
        + (np.atleast_1d(seeds).astype(np.uint64) + 1) * _INCREMENT
    )
    value = (value ^ value >> 30) * _FIRST_FACTOR
    value = (value ^ value >> 27) * _SECOND_FACTOR
    return value ^ value >> 31


def bucket_count(key_count: int) -> int:
    return key_count // 2 + 1


def get_buckets(keys: np.ndarray, key_count: int) -> np.ndarray:
    return (hash_keys(keys) % bucket_count(key_count)).astype(np.int64)


def get_slots(keys: np.ndarray, seeds: np.ndarray | int, key_count: int) -> np.ndarray:
    """Return each key's slot, given its bucket's seed. An unknown key maps to another key's slot."""
    return np.where(
        seeds < 0, ~seeds, (hash_keys(keys, seeds) % key_count).astype(np.int64)
    )


def find_seeds(keys: np.ndarray) -> np.ndarray:
    """Find a seed for each bucket, largest buckets first. Each seed is tried on all buckets of one size at once."""
    key_count = len(keys)
    if len(np.unique(keys)) < key_count:
        raise ValueError("A perfect hash needs distinct keys")
    buckets = get_buckets(keys, key_count)
    order = np.argsort(buckets)
    keys, buckets = keys[order], buckets[order]
    sizes = np.bincount(buckets, minlength=bucket_count(key_count))
    seeds = np.zeros(len(sizes), SEED_TYPE)
    is_free = np.ones(key_count, bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        bucket_keys = keys[sizes[buckets] == size].reshape(-1, size)
        seed = 0
        while len(pending):
            seed += 1
            slots = get_slots(bucket_keys, seed, key_count)
            _, inverse, slot_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            collision_free = (is_free[slots] & (slot_counts[inverse] == 1)).all(axis=1)
            seeds[pending[collision_free]], is_free[slots[collision_free]] = seed, False
            pending = pending[~collision_free]
            bucket_keys = bucket_keys[~collision_free]
    seeds[sizes == 1] = ~np.flatnonzero(is_free)
    return seeds
