"""Minimal perfect hashing by hash-and-displace: map ``n`` keys to slots 0 to ``n - 1`` without collisions.

Keys are hashed into groups of two on average, and each group stores one integer, its pilot. A non-negative pilot seeds
a hash that maps the group's keys to free slots. A negative pilot directly encodes the slot of a single-key group.
"""

import numpy as np

from halfspace.llm.arrays import mix64


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return a unique fingerprint for each 64-bit key, so fingerprint checks have no false positives."""
    return mix64(
        np.asarray(keys, np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    )


def group_count(num_keys: int) -> int:
    return num_keys // 2 + 1


def assign_groups(key_fingerprints: np.ndarray, num_keys: int) -> np.ndarray:
    return (mix64(key_fingerprints) % np.uint64(group_count(num_keys))).astype(np.int64)


def compute_slots(
    key_fingerprints: np.ndarray, pilots: np.ndarray, num_keys: int
) -> np.ndarray:
    """Return the slot of each fingerprint, given its group's pilot."""
    hashed = mix64(key_fingerprints ^ mix64(pilots.astype(np.int64) + 1)) % np.uint64(
        num_keys
    )
    return np.where(pilots < 0, -1 - pilots, hashed.astype(np.int64))


def find_pilots(key_fingerprints: np.ndarray) -> np.ndarray:
    """Find a pilot for every group, largest groups first. Groups of equal size are searched as one batch."""
    num_keys = len(key_fingerprints)
    group_ids = assign_groups(key_fingerprints, num_keys)
    group_sizes = np.bincount(group_ids, minlength=group_count(num_keys))
    by_group = np.lexsort([key_fingerprints, group_ids])
    pilots = np.zeros(group_count(num_keys), np.int32)
    occupied = np.zeros(num_keys, bool)
    for group_size in range(group_sizes.max(), 1, -1):
        pending = by_group[group_sizes[group_ids[by_group]] == group_size].reshape(
            -1, group_size
        )
        while len(pending):
            slots = compute_slots(
                key_fingerprints[pending], pilots[group_ids[pending]], num_keys
            )
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            placed = (is_first_occurrence.reshape(slots.shape) & ~occupied[slots]).all(
                axis=1
            )
            occupied[slots[placed]] = True
            pending = pending[~placed]
            pilots[group_ids[pending[:, 0]]] += 1
    pilots[group_sizes == 1] = -1 - np.flatnonzero(~occupied)
    return pilots
