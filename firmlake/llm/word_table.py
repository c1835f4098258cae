"""Vectorized assignment of integer ids to the distinct words in a text stream.

A Python ``dict`` with a million words incurs several CPU cache misses per lookup. This hash table
stores the raw word bytes in flat arrays, so lookups are exact and many times faster.
"""

import numpy as np

MAX_WORD_BYTES = 24

_SPACE = 0x20
_MASKS = (255 * np.tri(MAX_WORD_BYTES + 1, MAX_WORD_BYTES, -1, np.uint8)).view(
    np.uint64
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordSpans:
    """Byte ``starts`` and ``lengths`` of the words in ``text``, split on ASCII whitespace."""

    def __init__(self, text: bytes):
        self._text = text
        data = np.frombuffer(b"".join([b" ", text, b" " * MAX_WORD_BYTES]), np.uint8)
        is_space = (data == _SPACE) | (data - 0x09 <= 0x0D - 0x09)
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - boundaries[::2]

        # XOR maps the space byte to zero, so zero padding cannot make distinct words collide.
        remapped = data[1:] ^ _SPACE
        self._windows = np.ndarray(
            len(text) + 1, f"V{MAX_WORD_BYTES}", remapped, strides=(1,)
        )

    def keys(self, indices: np.ndarray) -> np.ndarray:
        """Pack the selected words, each at most ``MAX_WORD_BYTES`` long, into rows of uint64."""
        keys = (
            self._windows[self.starts[indices]]
            .view(np.uint64)
            .reshape(-1, MAX_WORD_BYTES // 8)
        )
        return keys & _MASKS.take(self.lengths[indices], axis=0)

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        spans = zip(self.starts[indices].tolist(), self.lengths[indices].tolist())
        return [self._text[start : start + length] for start, length in spans]


class WordTable:
    """Linear-probing hash table giving up to ``2 ** bits`` keys 0-based ids in insertion order."""

    def __init__(self, bits: int):
        self.size = 0
        self._keys = np.empty((2**bits, MAX_WORD_BYTES // 8), np.uint64)
        self._slots = np.full(2 ** (bits + 1), -1, np.int32)
        self._shift = 63 - bits

    def number(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up or insert ``keys``; return their ids and one index into ``keys`` per new id."""
        hashes = np.zeros(len(keys), np.uint64)
        for column in keys.T[::-1]:
            hashes = (hashes ^ hashes >> 32 ^ column) * _MULTIPLIER
        slots = (hashes >> self._shift).view(np.int64)
        pending = np.arange(len(keys))
        word_ids = np.empty(len(keys), np.int64)
        new_key_indices = [pending[:0]]
        while len(pending):
            stored_ids = self._slots[slots]
            candidates = np.flatnonzero(stored_ids < 0)
            self._slots[slots[candidates]] = candidates
            inserted = candidates[self._slots[slots[candidates]] == candidates]
            self._slots[slots[inserted]] = self.size + np.arange(len(inserted))
            self._keys[self.size : self.size + len(inserted)] = keys.take(
                inserted, axis=0
            )
            self.size += len(inserted)
            new_key_indices.append(pending[inserted])

            stored_ids[candidates] = self._slots[slots[candidates]]
            word_ids[pending] = stored_ids
            diff0, diff1, diff2 = (self._keys.take(stored_ids, axis=0) ^ keys).T
            collisions = np.flatnonzero((diff0 | diff1 | diff2) != 0)
            pending = pending[collisions]
            keys = keys.take(collisions, axis=0)
            slots = (slots[collisions] + 1) % len(self._slots)
        return word_ids, np.concatenate(new_key_indices)

    def keep_first(self, count: int) -> None:
        """Evict all but the oldest ``count`` keys. Safe because probes only pass older keys."""
        self._slots[self._slots >= count] = -1
        self.size = count
