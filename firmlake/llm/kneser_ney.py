"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998) stored in sorted hash arrays.

Each n-gram is a row of code points, the last of which is the character to predict.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from firmlake.llm.arrays import portions

_SPACE = ord(" ")
_CHUNK_CHARACTERS = 2**19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Backoff probability for the lowest order. Shared by all languages so their scores are comparable.
_UNSEEN_CHARACTER_PROBABILITY = 2.0**-16


class NgramBatch(NamedTuple):
    """N-grams from a batch of text chunks. Chunk ``i`` has ``lengths[i]`` ``occurrences``."""

    distinct: np.ndarray
    occurrences: np.ndarray
    texts: np.ndarray
    lengths: np.ndarray


def extract_ngrams(texts: list[str], order: int) -> Iterator[NgramBatch]:
    """Yield all n-grams of the texts in batches of bounded size.

    Letters are lowercased, and each run of characters other than letters and marks becomes one
    space. Very long texts are split into chunks, each padded with spaces at both ends.
    """
    chunks = [
        (text_index, f"{' ' * (order - 1)}{text[start : start + _CHUNK_CHARACTERS]} ")
        for text_index, text in enumerate(texts)
        for start in range(0, len(text), _CHUNK_CHARACTERS)
    ]
    sizes = np.array([len(chunk) for _, chunk in chunks])
    for batch_slice in portions(sizes, _CHUNK_CHARACTERS):
        text_indices, padded = zip(*chunks[batch_slice])
        symbols = _build_symbol_table()[
            np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        ]
        starts = np.cumsum(sizes[batch_slice]) - sizes[batch_slice]
        in_word = symbols != _SPACE
        is_target = in_word | np.append(False, in_word[:-1])
        keep_mask = is_target.copy()
        keep_mask[starts[:, None] + np.arange(order - 1)] = True
        if not is_target.any():
            continue

        windows = sliding_window_view(symbols[keep_mask], order)
        window_indices = np.flatnonzero(is_target[keep_mask][order - 1 :])
        occurrences, hashes = pd.factorize(
            _hash_ngrams(windows)[window_indices], size_hint=2**15
        )
        distinct_indices = np.empty(len(hashes), np.int64)
        distinct_indices[occurrences] = window_indices
        lengths = np.add.reduceat(is_target, starts, dtype=np.int64)
        yield NgramBatch(
            windows[distinct_indices], occurrences, np.array(text_indices), lengths
        )


@cache
def _build_symbol_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for character in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table


def _hash_ngrams(grams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(grams), np.uint64)
    for column in grams.T:
        hashes += column
        hashes *= _HASH_MULTIPLIER
    return hashes


@dataclass(frozen=True)
class _SortedHashLookup:
    """Lookup table sorted by n-gram hash. Missing n-grams map to ``default``."""

    hashes: np.ndarray
    values: np.ndarray
    default: float

    def __getitem__(self, grams: np.ndarray) -> np.ndarray:
        codes, query_hashes = pd.factorize(_hash_ngrams(grams))
        indices = np.searchsorted(self.hashes, query_hashes).clip(
            max=len(self.hashes) - 1
        )
        return np.where(
            self.hashes[indices] == query_hashes, self.values[indices], self.default
        )[codes]


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights per order, unigrams first."""

    levels: list[tuple[_SortedHashLookup, _SortedHashLookup]]

    @classmethod
    def fit(
        cls, grams: np.ndarray, counts: np.ndarray, max_grams: int | None = None
    ) -> "CharacterModel":
        """Fit a model on distinct highest-order n-grams. Lower orders use continuation counts.

        All n-grams contribute to the estimates, but the highest order is pruned to the
        ``max_grams`` most frequent. Pruned probability mass goes to the context's backoff weight.
        """
        levels = []
        while grams.shape[1]:
            hashes = _hash_ngrams(grams)
            context_hashes, context_ids = np.unique(
                _hash_ngrams(grams[:, :-1]), return_inverse=True
            )
            num_singletons = np.count_nonzero(counts == 1)
            num_doubletons = np.count_nonzero(counts == 2)
            discount = (num_singletons + 1) / (num_singletons + 2 * num_doubletons + 2)
            context_totals = np.bincount(context_ids, counts)
            top_indices = np.lexsort((hashes, -counts))[: None if levels else max_grams]
            top_indices = top_indices[np.argsort(hashes[top_indices])]
            discounted_probs = (counts[top_indices] - discount) / context_totals[
                context_ids[top_indices]
            ]
            used_contexts, inverse = np.unique(
                context_ids[top_indices], return_inverse=True
            )
            backoff = _SortedHashLookup(
                context_hashes[used_contexts],
                1 - np.bincount(inverse, discounted_probs),
                1,
            )
            levels.append(
                (_SortedHashLookup(hashes[top_indices], discounted_probs, 0), backoff)
            )
            suffix_hashes = _hash_ngrams(grams[:, 1:])
            _, first_indices, counts = np.unique(
                suffix_hashes, return_index=True, return_counts=True
            )
            grams = grams[first_indices, 1:]
        return cls(levels[::-1])

    @property
    def alphabet_bits(self) -> float:
        """Entropy, in bits per character, of a uniform distribution over the observed alphabet."""
        return float(np.log2(len(self.levels[0][0].hashes)))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of the last character of each n-gram."""
        probability = np.full(len(grams), _UNSEEN_CHARACTER_PROBABILITY)
        for order, (discounted_probs, backoff) in enumerate(self.levels, 1):
            suffix = grams[:, -order:]
            probability = (
                discounted_probs[suffix] + backoff[suffix[:, :-1]] * probability
            )
        return -np.log2(probability)
