"""NumPy idioms for the work inside one task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of each range ``[start, start + length)``, one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def portions(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into even runs whose sizes, without the last item's, stay below ``limit``."""
    if not len(sizes):
        return
    ends = np.cumsum(sizes, dtype=np.int64)
    count = int(ends[-1]) // limit + 1
    portion = (ends - sizes) // (ends[-1] // count + 1)
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(sizes)]
    ):
        yield slice(start, stop)


def sorting_order(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of 64-bit integers.

    NumPy sorts values several times faster than it sorts indices. So each key's place rides along
    below its leading bits, and the rare keys that differ only further down are put right after.
    """
    if not len(keys):
        return np.zeros(0, np.int64)
    spread = (keys - keys.min()).view(np.uint64)
    spread <<= np.uint64(64 - max(1, int(spread.max()).bit_length()))
    place_bits = np.uint64(2 ** len(keys).bit_length() - 1)
    spread &= ~place_bits
    spread |= np.arange(len(keys), dtype=np.uint64)
    spread.sort()
    order = (spread & place_bits).view(np.int64)
    nearly = keys[order]
    return (
        order[np.argsort(nearly, kind="stable")]
        if (nearly[1:] < nearly[:-1]).any()
        else order
    )


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 64-bit keys in ascending order, and the place of each key among them."""
    order = sorting_order(keys)
    ordered = keys[order]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = ordered[1:] != ordered[:-1]
    places = np.empty_like(order)
    places[order] = np.cumsum(is_first) - 1
    return ordered[is_first], places


def scramble(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit integers: the finaliser of the SplitMix64 generator."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
