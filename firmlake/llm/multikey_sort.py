"""Vectorized multikey quicksort of byte strings (Bentley and Sedgewick, 1997).

Strings are the rows of a byte matrix whose width is a multiple of eight; each key is eight bytes.
"""

import numpy as np


def multikey_argsort(strings: np.ndarray) -> np.ndarray:
    """Return the row indices that sort the strings. The sort is stable.

    Each pass does a three-way partition of every unsorted group around a random pivot, comparing
    a single key. Rows equal to the pivot advance to the next key, so a common prefix is read once.
    """
    keys_per_row = strings.shape[1] // 8
    keys = np.ascontiguousarray(strings).view(">u8").astype(np.uint64).ravel()
    ranks = np.zeros(len(strings), np.int64)

    rows = np.random.default_rng(0).permutation(len(strings))
    group = np.zeros(len(rows), np.int64)
    first_rank = np.zeros(1, np.int64)
    depth = np.zeros(1, np.int64)
    while len(rows):
        key = keys[rows * keys_per_row + depth[group]]
        pivots = np.empty(len(depth), np.uint64)
        pivots[group] = key
        pivot = pivots[group]
        partition = 3 * group + (key >= pivot) + (key > pivot)

        sizes = np.bincount(partition, minlength=3 * len(depth))
        first_rank = np.repeat(first_rank, 3)
        depth = np.repeat(depth, 3)
        first_rank[1::3] += sizes[0::3]
        first_rank[2::3] += sizes[0::3] + sizes[1::3]
        depth[1::3] += 1

        is_unsorted = (sizes > 1) & (depth < keys_per_row)
        is_active = is_unsorted[partition]
        ranks[rows[~is_active]] = first_rank[partition[~is_active]]
        rows = rows[is_active]
        group = (np.cumsum(is_unsorted) - 1)[partition[is_active]]
        first_rank = first_rank[is_unsorted]
        depth = depth[is_unsorted]
    return np.argsort(ranks, kind="stable")


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the common prefix length, in bytes, of each pair of adjacent rows."""
    mismatches = strings[1:] != strings[:-1]
    first_diff = mismatches.argmax(axis=1)
    return np.where(
        mismatches[np.arange(len(first_diff)), first_diff], first_diff, strings.shape[1]
    )
