"""One shard of a BM25 inverted index (Robertson and Zaragoza, 2009), over token ids."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from firmlake.llm.arrays import ranges, scramble, sorting_order
from firmlake.llm.tokenizing import Tokens

_K1 = 1.2
_B = 0.75
_QUERIES_PER_GROUP = 4096
_QUERY_BATCH_SIZE = 128
_DOCUMENTS_PER_TILE = 256

# Memory limits for a search: pairs buffered for scoring, and the dense weight lookup table.
_WAITING_PAIRS = 2**20
_CROWD_PAIRS = 2**17
_DENSE_WEIGHTS = 2**19
_PAIRS_AT_ONCE = 2048

# Documents are ordered by approximate k-means on the most frequent terms. Results are unaffected.
_CLUSTERS = 16
_CLUSTER_TERMS = 512
_CLUSTER_SAMPLE = 2048
_CLUSTER_STEPS = 5

# A cluster's longest documents match best, so they come first, in bands ending at these quantiles.
_BANDS = (1 / 64, 1 / 8)

# Score bounds are quantized to two bytes. A candidate packs (query, inverted bound, document).
_MAX_QUANTIZED_LEVEL = 2**16 - 1

# Scoring an individual pair costs about as much as scoring this many pairs in dense rows.
_LOOKUP_COST = 8

# A match packs the inverted score (high bits) and document number (low bits), so lower is better.
MAX_DOCUMENTS = 2**32 - 1
_NO_MATCH = 2**63 - 1
_SCORE_BITS = 2**31 - 1


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide statistics, shared by all shards so that their scores are comparable."""

    documents: int
    tokens: int
    documents_with_term: np.ndarray

    def rarity(self) -> np.ndarray:
        doc_freq = self.documents_with_term
        return np.log1p((self.documents - doc_freq + 0.5) / (doc_freq + 0.5)).astype(
            np.float32
        )


def count_terms(documents: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (document, term) pairs in sorted order, with their term frequencies."""
    term_bits = 8 * documents.ids.itemsize
    pair_dtype = np.min_scalar_type(len(documents.lengths) << term_bits)
    doc_idx = np.arange(len(documents.lengths), dtype=pair_dtype)
    pairs = (doc_idx << term_bits).repeat(documents.lengths)
    pairs, counts = np.unique(pairs | documents.ids, return_counts=True)
    return pairs >> term_bits, pairs.astype(documents.ids.dtype), counts


class CountedTerms(NamedTuple):
    """Per-document BM25 inputs: distinct terms, term frequencies and document length."""

    terms: Tokens
    counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, documents: Tokens) -> "CountedTerms":
        doc_idx, terms, counts = count_terms(documents)
        offsets = np.searchsorted(
            doc_idx, np.arange(doc_idx[-1] + 2, dtype=doc_idx.dtype)
        )
        return cls(Tokens(terms, np.diff(offsets)), counts, documents.lengths)


class Bm25Index:
    """Inverted index mapping each term to its (document, BM25 weight) postings."""

    def __init__(self, documents: Tokens | CountedTerms, corpus: CorpusStatistics):
        term_counts = (
            CountedTerms.of(documents) if isinstance(documents, Tokens) else documents
        )
        self._terms, terms_per_doc = term_counts.terms
        self._first_term = np.append(0, np.cumsum(terms_per_doc))
        doc_idx = np.arange(len(terms_per_doc), dtype=np.uint32).repeat(terms_per_doc)

        relative_lengths = term_counts.lengths * (corpus.documents / corpus.tokens)
        length_norm = _K1 * (1 - _B + _B * relative_lengths)
        length_norm = length_norm.astype(np.float32).repeat(terms_per_doc)
        tf = term_counts.counts.astype(np.float32)
        saturated_tf = tf * (_K1 + 1) / (tf + length_norm)
        self._owners, self._weights = (
            doc_idx,
            corpus.rarity()[self._terms] * saturated_tf,
        )

    @cached_property
    def _postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Documents and weights sorted by term, with each posting list's offset and length."""
        by_term = np.argsort(self._terms, kind="stable")
        counts = np.bincount(self._terms)
        return (
            self._owners[by_term],
            self._weights[by_term],
            np.cumsum(counts) - counts,
            counts,
        )

    def weighted_terms(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the terms and weights in document order, and the number of terms per document."""
        return self._terms, self._weights, np.diff(self._first_term)

    def query_of(self, document: int, query_terms: int) -> np.ndarray:
        """Return the ``query_terms`` highest-weighted terms of a document."""
        span = slice(self._first_term[document], self._first_term[document + 1])
        return self._terms[span][
            np.argsort(-self._weights[span], kind="stable")[:query_terms]
        ]

    def queries(self, query_terms: int) -> Tokens:
        """Compute :meth:`query_of` for all documents."""
        order = sorting_order(
            self._owners.astype(np.int64) << 31 | _inverted(self._weights)
        )
        lengths = np.minimum(np.diff(self._first_term), query_terms)
        return Tokens(
            self._terms[order[ranges(self._first_term[:-1], lengths)]], lengths
        )

    def scores_like(self, document: int, query_terms: int) -> np.ndarray:
        """Score all documents against the top ``query_terms`` terms of ``document``."""
        query = self.query_of(document, query_terms)
        documents, weights, offsets, counts = self._postings
        postings = ranges(offsets[query], counts[query])
        return np.bincount(
            documents[postings], weights[postings], len(self._first_term) - 1
        )


class BestMatches:
    """Shard-local search for each query's top ``depth`` matches among ``documents`` documents.

    If documents arrive in random order, a shard is unlikely to hold much more than its proportional
    share of the top matches, so it retains only that many. Each query has a *cutoff* up to which
    its matches are complete, so the merged results of all shards are exact if they exceed no
    shard's cutoff. Without ``documents``, a shard retains ``depth`` matches, which is always exact.

    Weights are rounded up to integer *levels*, giving tight upper bounds on scores. Similar
    documents share a tile, and a query skips tiles whose maximum levels cannot reach its current
    top matches. Only the pairs that survive this pruning are scored.
    """

    def __init__(
        self,
        queries: Tokens,
        depth: int,
        corpus: CorpusStatistics,
        documents: int | None = None,
    ):
        self._depth = depth
        self._documents = documents
        self._added = 0

        # Pad short queries with a term that appears in no document.
        pad_id = len(corpus.documents_with_term)
        mask = np.arange(queries.lengths.max()) < queries.lengths[:, None]
        terms = np.full(mask.shape, pad_id, np.min_scalar_type(pad_id))
        terms[mask] = queries.ids

        max_weights = np.append(corpus.rarity() * (_K1 + 1.001), np.float32(0))
        max_score = max(max_weights[terms].sum(axis=1).max(), max_weights.max())
        self._scale = max(0, _MAX_QUANTIZED_LEVEL - terms.shape[1]) / max_score
        self._terms, self._all_terms = terms, pad_id + 1
        self._common = np.argsort(-corpus.documents_with_term)[:_CLUSTER_TERMS]
        self._groups = [
            _QueryBatch(start, terms[start : start + _QUERIES_PER_GROUP], self._scale)
            for start in range(0, len(terms), _QUERIES_PER_GROUP)
        ]

    def add(self, numbers: np.ndarray, terms: Tokens, weights: np.ndarray) -> None:
        """Run all queries against a batch of documents. Larger batches allow more pruning."""
        block = _Block(numbers, terms, weights, self._all_terms)
        self._added += len(numbers)
        pending, num_pending = [], 0
        for pairs in self._candidates(block):
            pending = [*pending, pairs]
            num_pending = num_pending + len(pairs)
            if num_pending >= _WAITING_PAIRS:
                self._score(block, np.sort(np.concatenate(pending)))
                pending, num_pending = [], 0
        if num_pending:
            self._score(block, np.sort(np.concatenate(pending)))

    def found(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the query indices, cutoffs, match counts and matches of each query group."""
        for group in self._groups:
            is_valid = (
                group.matches <= np.minimum(group.cutoffs, _NO_MATCH - 1)[:, None]
            )
            query_idx = group.first + np.arange(len(is_valid))
            yield query_idx, group.cutoffs, is_valid.sum(axis=1), group.matches[
                is_valid
            ]

    def _candidates(self, block: "_Block") -> Iterator[np.ndarray]:
        """Yield candidate pairs to score, flushing early if tied bounds fill the buffer."""
        for group in self._groups:
            group.make_room(self._share())
        for tile in block.tiles(self._common, self._scale):
            for group in self._groups:
                if group.meet(tile) > _CROWD_PAIRS + 2 * group.matches.size:
                    yield group.release()
        for group in self._groups:
            yield group.release()

    def _score(self, block: "_Block", pairs: np.ndarray) -> None:
        """Score the sorted ``pairs`` and retain this shard's quota of top matches per query."""
        query_idx = pairs & MAX_DOCUMENTS
        doc_idx = pairs >> 32
        scores = _inverted(block.scores(self._terms, query_idx, doc_idx))
        order = sorting_order(query_idx << 31 | scores)
        query_idx = query_idx[order]
        matches = (scores << 32 | block.numbers[doc_idx])[order]
        offsets = np.searchsorted(query_idx, np.arange(len(self._terms) + 1))
        for group in self._groups:
            group_offsets = offsets[group.first : group.first + _QUERIES_PER_GROUP + 1]
            counts = np.minimum(np.diff(group_offsets), self._share())
            queries = np.flatnonzero(counts)
            top_matches = np.full((len(queries), counts.max()), _NO_MATCH)
            mask = np.arange(counts.max()) < counts[queries, None]
            top_matches[mask] = matches[ranges(group_offsets[:-1], counts)]
            group.keep_best(queries, top_matches)

    def _share(self) -> int:
        """Return the top-match quota for the documents so far: mean + six standard deviations."""
        if self._documents is None:
            return self._depth
        mean = self._depth * self._added / self._documents
        return min(self._depth, math.ceil(mean + 6 * math.sqrt(mean)) + 4)


class _Postings(NamedTuple):
    """Parallel arrays holding the document index, term and weight of each posting."""

    owners: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class _Block:
    """A batch of documents and their weighted terms, sorted by document number."""

    def __init__(
        self, numbers: np.ndarray, terms: Tokens, weights: np.ndarray, vocab_size: int
    ):
        order = np.argsort(numbers)
        self.numbers = numbers[order]
        self._all_terms = vocab_size
        self._starts = terms.starts[order]
        self._lengths = terms.lengths[order]
        self._terms, self._weights = terms.ids, weights
        self._place_of = _build_term_lookup(terms.ids, vocab_size)

    def tiles(self, common_terms: np.ndarray, scale: float) -> Iterator["_Tile"]:
        """Split the documents into tiles, ordered by length band and then by cluster."""
        clusters = self._clusters(common_terms)
        order = np.lexsort((-self._lengths, clusters))
        sizes = np.bincount(clusters)
        bands = np.searchsorted(_BANDS, ranges(0 * sizes, sizes) / sizes.repeat(sizes))
        order = order[np.argsort(bands, kind="stable")]
        for documents in _split_into_chunks(order, _DOCUMENTS_PER_TILE):
            postings = self._postings(documents)
            yield _Tile(
                documents, self.numbers[documents], postings, scale, self._all_terms
            )

    def scores(
        self, terms: np.ndarray, query: np.ndarray, document: np.ndarray
    ) -> np.ndarray:
        """Score (query, document) pairs term by term. Pairs must be sorted by ``document``."""
        stride = int(self._place_of.max()) + 1
        term_idx = self._place_of.astype(np.min_scalar_type(stride)).take(terms)
        doc_starts = np.flatnonzero(np.diff(document, prepend=-1))
        documents = document[doc_starts]
        step = max(1, _DENSE_WEIGHTS // stride)
        boundaries = np.append(doc_starts, len(query))
        row_offsets = (np.arange(len(documents)) % step * stride).repeat(
            np.diff(boundaries)
        )
        dense = np.zeros(step * stride, np.float32)
        scores = np.zeros(len(query), np.float32)
        for start, stop in pairwise([*range(0, len(documents), step), len(documents)]):
            doc_idx, doc_terms, weights = self._postings(documents[start:stop])
            flat_idx = doc_idx * stride + self._place_of.take(doc_terms)
            dense[flat_idx] = weights
            for offset in range(boundaries[start], boundaries[stop], _PAIRS_AT_ONCE):
                pairs = slice(offset, min(offset + _PAIRS_AT_ONCE, boundaries[stop]))
                lookup_idx = term_idx.take(query[pairs], axis=0).T.astype(
                    np.intp, order="C"
                )
                lookup_idx += row_offsets[pairs]
                scores[pairs] = sum(dense.take(lookup_idx, mode="wrap"))
            dense[flat_idx] = 0
        return scores

    def _postings(self, documents: np.ndarray) -> _Postings:
        lengths = self._lengths[documents]
        posting_idx = ranges(self._starts[documents], lengths)
        doc_idx = np.arange(len(lengths)).repeat(lengths)
        return _Postings(
            doc_idx, self._terms.take(posting_idx), self._weights.take(posting_idx)
        )

    def _clusters(self, common_terms: np.ndarray) -> np.ndarray:
        """Assign each document to a cluster based on which ``common_terms`` it contains."""
        term_lookup = _build_term_lookup(common_terms, self._all_terms)
        all_docs = np.arange(len(self.numbers))

        def build_features(documents: np.ndarray) -> np.ndarray:
            doc_idx, terms, _ = self._postings(documents)
            features = np.zeros((len(documents), len(common_terms) + 1), np.float32)
            features.ravel()[doc_idx * features.shape[1] + term_lookup.take(terms)] = 1
            return features[:, 1:]

        centroids = _fit_centroids(
            build_features(np.argsort(scramble(self.numbers))[:_CLUSTER_SAMPLE])
        )
        chunks = map(build_features, _split_into_chunks(all_docs, _DOCUMENTS_PER_TILE))
        return np.concatenate(
            [(features @ centroids.T).argmax(axis=1) for features in chunks]
        )


class _Tile:
    """A subset of a block's documents as dense matrices, with one row per distinct term."""

    def __init__(
        self,
        documents: np.ndarray,
        numbers: np.ndarray,
        postings: _Postings,
        scale: float,
        vocab_size: int,
    ):
        self._documents = documents
        self._numbers = numbers
        self._weights = postings.weights
        self._place_of = _build_term_lookup(postings.terms, vocab_size)
        self._cells = (
            self._place_of.take(postings.terms) * _DOCUMENTS_PER_TILE + postings.owners
        )
        self._levels = self._matrix(np.ceil(postings.weights * scale).astype(np.uint16))
        self._peaks = self._levels.max(axis=1).take(self._place_of)

    def reaching(
        self, terms: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidates whose score bounds meet ``thresholds``, one query per ``terms`` row.

        Queries with so many candidates that scoring the whole tile is cheaper are listed separately.
        """
        queries = np.flatnonzero(
            np.einsum("qt->q", self._peaks.take(terms, mode="wrap")) >= thresholds
        )
        bounds = self._sums(self._levels, terms.take(queries, axis=0))
        is_candidate = bounds >= thresholds[queries, None].astype(np.uint16)
        is_candidate[:, len(self._documents) :] = False
        counts = np.bitwise_count(is_candidate.view(np.uint64)).sum(
            axis=1, dtype=np.uint16
        )
        is_dense = counts > _DOCUMENTS_PER_TILE // _LOOKUP_COST
        is_candidate[is_dense] = False
        flat_idx = _sparse_flatnonzero(is_candidate.ravel())
        row = flat_idx // _DOCUMENTS_PER_TILE
        doc_idx = self._documents[flat_idx - row * _DOCUMENTS_PER_TILE]
        return (queries[row] << 16 | ~bounds.take(flat_idx)) << 32 | doc_idx, queries[
            is_dense
        ]

    def matches(self, terms: np.ndarray) -> np.ndarray:
        """Return all matches for each row of ``terms``. Scores are bit-identical to a block's."""
        scores = self._sums(self._weights_by_term, terms)[:, : len(self._numbers)]
        return _inverted(scores) << 32 | self._numbers

    @cached_property
    def _weights_by_term(self) -> np.ndarray:
        return self._matrix(self._weights)

    def _matrix(self, values: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self._place_of.max() + 1, _DOCUMENTS_PER_TILE), values.dtype)
        matrix.ravel()[self._cells] = values
        return matrix

    def _sums(self, matrix: np.ndarray, terms: np.ndarray) -> np.ndarray:
        term_idx = self._place_of.take(terms.T, mode="wrap")
        sums = np.empty((len(terms), _DOCUMENTS_PER_TILE), matrix.dtype)
        buffer = np.empty_like(sums[:_QUERY_BATCH_SIZE])
        for start in range(0, len(terms), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            _add_rows(
                matrix, term_idx[:, batch], sums[batch], buffer[: len(terms) - start]
            )
        return sums


class _QueryBatch:
    """Top matches for the queries beginning at index ``start``, one per row of ``terms``."""

    def __init__(self, start: int, terms: np.ndarray, scale: float):
        self.first = start
        self._terms = terms.astype(np.intp)
        self._scale = scale
        self.matches = np.zeros((len(terms), 0), np.int64)
        self.cutoffs = np.full(len(terms), _NO_MATCH)
        self._least = np.zeros(len(terms), np.int32)
        self._held = [np.zeros(0, np.int64)]
        self._fresh = 0

    def make_room(self, count: int) -> None:
        """Grow the capacity to ``count`` matches per query."""
        padding = count - self.matches.shape[1]
        self.matches = np.pad(
            self.matches, [(0, 0), (0, padding)], constant_values=_NO_MATCH
        )

    def meet(self, tile: _Tile) -> int:
        """Buffer the tile's candidate pairs and return the total number buffered."""
        candidates, dense_queries = tile.reaching(self._terms, self._least)
        if len(dense_queries):
            self.keep_best(dense_queries, tile.matches(self._terms[dense_queries]))
        self._held.append(candidates)
        self._fresh += len(candidates)
        if self._fresh > self.matches.size / 2:
            self._thin()
        return len(self._held[0]) + self._fresh

    def release(self) -> np.ndarray:
        """Flush the buffered pairs for scoring, each packed as ``doc_idx << 32 | query_idx``."""
        self._thin()
        (candidates,), self._held = self._held, [np.zeros(0, np.int64)]
        return (candidates & MAX_DOCUMENTS) << 32 | self.first + (candidates >> 48)

    def keep_best(self, queries: np.ndarray, matches: np.ndarray) -> None:
        """Merge each row of ``matches`` into the top matches of the corresponding query."""
        merged = np.hstack([self.matches[queries], matches])
        k = self.matches.shape[1]
        merged.partition(k - 1)
        cutoffs = np.minimum(self.cutoffs[queries], merged[:, k - 1])
        self.matches[queries], self.cutoffs[queries] = merged[:, :k], cutoffs
        self._least[queries] = np.maximum(
            self._least[queries], self._least_levels(cutoffs)
        )

    def _thin(self) -> None:
        """Prune candidates that cannot reach the top k, given the buffered and scored pairs."""
        candidates = np.concatenate(self._held)
        k = self.matches.shape[1]
        boundaries = np.arange(len(self._terms) + 1, dtype=np.int32) << 16
        keys = (candidates >> 32).astype(np.int32)
        ranked = np.sort(
            np.append(keys, boundaries[1:, None] - 1 - self._least_levels(self.matches))
        )
        upper_bounds = (
            ~ranked[np.searchsorted(ranked, boundaries[:-1]) + k - 1]
            & _MAX_QUANTIZED_LEVEL
        )

        # Rounding up overestimates each term's weight by less than one level.
        lower_bounds = (0.999 * upper_bounds).astype(np.int32) - self._terms.shape[1]
        self._least = np.maximum(self._least, lower_bounds)
        meets_threshold = keys < (boundaries[1:] - self._least).take(candidates >> 48)
        self._held, self._fresh = [candidates.compress(meets_threshold)], 0

    def _least_levels(self, matches: np.ndarray) -> np.ndarray:
        """Return the minimum quantized bounds needed to tie ``matches``, allowing for rounding."""
        scores = (_SCORE_BITS - (matches >> 32)).astype(np.int32).view(np.float32)
        return np.ceil(scores * (0.999 * self._scale)).astype(np.int32)


def extract_doc_numbers(matches: np.ndarray) -> np.ndarray:
    return matches & MAX_DOCUMENTS


def _inverted(scores: np.ndarray) -> np.ndarray:
    return _SCORE_BITS - scores.view(np.int32).astype(np.int64)


def _add_rows(
    matrix: np.ndarray, rows: np.ndarray, total: np.ndarray, spare: np.ndarray
) -> None:
    """Fill ``total`` with the sum of the matrix rows indexed by each column of ``rows``."""
    matrix.take(rows[0], axis=0, out=total, mode="clip")
    for row_idx in rows[1:]:
        total += matrix.take(row_idx, axis=0, out=spare, mode="clip")


def _fit_centroids(sample: np.ndarray) -> np.ndarray:
    """Fit spherical k-means and return the centroids in greedy nearest-neighbour order."""

    def normalize(rows: np.ndarray) -> np.ndarray:
        return rows / np.linalg.norm(rows, axis=1, keepdims=True).clip(1)

    centroids = normalize(sample[np.arange(_CLUSTERS) * len(sample) // _CLUSTERS])
    for _ in range(_CLUSTER_STEPS):
        assignments = np.eye(_CLUSTERS, dtype=np.float32)[
            (sample @ centroids.T).argmax(axis=1)
        ]
        centroids = normalize(assignments.T @ sample)
    for i in range(1, _CLUSTERS):
        nearest = i + (centroids[i:] @ centroids[i - 1]).argmax()
        centroids[[i, nearest]] = centroids[[nearest, i]]
    return centroids


def _build_term_lookup(terms: np.ndarray, vocab_size: int) -> np.ndarray:
    """Map the distinct ``terms`` to consecutive indices from 1, and all other terms to 0."""
    is_present = np.zeros(-(-vocab_size // 8) * 8, bool)
    lookup = np.zeros(vocab_size, np.intp)
    is_present[terms.astype(np.intp)] = True
    distinct_terms = _sparse_flatnonzero(is_present)
    lookup[distinct_terms] = np.arange(len(distinct_terms)) + 1
    return lookup


def _sparse_flatnonzero(flags: np.ndarray) -> np.ndarray:
    """Compute ``flatnonzero`` for a sparse boolean array by scanning eight flags at a time."""
    words = flags.view(np.uint64)
    word_idx = np.flatnonzero(words != 0)
    flag_idx = np.flatnonzero(words[word_idx].view(bool))
    return word_idx[flag_idx >> 3] << 3 | flag_idx & 7


def _split_into_chunks(items: np.ndarray, size: int) -> list[np.ndarray]:
    return np.split(items, range(size, len(items), size))
