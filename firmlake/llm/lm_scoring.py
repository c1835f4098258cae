"""Score documents with a bigram model that is too large for a single machine.

An interpolated model decomposes into additive weights. With ``P(w | u) = a(u, w) + b(u) P(w)``::

    log P(w | u) = log b(u) + log P(w) + log(1 + a(u, w) / (b(u) P(w)))

The end token also serves as the first context, so every token in a text is a context exactly once.
A unigram's weight is therefore ``log b(w) + log P(w)``, an observed bigram's is the last term, and
scoring a text takes one join of its unigrams and bigrams with the weights. A bounded number of
frequent n-grams use a broadcast join; the rest use a shuffle join with the sharded model.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from firmlake.llm.arrays import distinct, scramble, sorting_order
from firmlake.llm.blocks import (
    BLOCK_SCHEMA,
    BlockStream,
    Columns,
    ShardRouter,
    serialize_blocks,
    concatenate,
    coalesce_blocks,
    map_shards,
    take,
    deserialize_block,
)
from firmlake.llm.corpus import select_document_texts
from firmlake.llm.workers import Batches, map_texts

MAX_BROADCAST_WEIGHTS = 2**23
_MIN_FREQUENT_COUNT = 16
_TEXT_BATCH_BYTES = 2**22

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = b""

_SUMS_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, weight double"
)
_EMPTY_WEIGHTS = {
    "key": np.zeros(0, np.int64),
    "weight": np.zeros(0, np.float32),
    "count": np.zeros(0, np.int64),
}


def hash_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all tokens and the token count of each text.

    Each text is lowercased (A-Z only), split on ASCII whitespace and terminated with an end token.
    """
    token_hashes = [
        np.fromiter(
            map(xxh3_64_intdigest, [*text.lower().split(), _END_TOKEN]), np.uint64
        )
        for text in texts
    ]
    return np.concatenate(token_hashes), np.array(
        [len(hashes) for hashes in token_hashes]
    )


def hash_bigrams(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return scramble(contexts) + words


def _assign_shards(hashes: np.ndarray, route: ShardRouter) -> np.ndarray:
    """Shard by the leading hash bits, so the keys within a block need not store them."""
    return (hashes.view(np.uint64) >> 32) * route.shards >> 32


@dataclass(frozen=True)
class WeightLayout:
    """Weight partitioning: broadcast n-grams seen at least ``frequent`` times, shard the rest."""

    route: ShardRouter
    frequent: int

    @classmethod
    def for_corpus(cls, num_tokens: int, num_shards: int) -> "WeightLayout":
        """Choose a frequency threshold that bounds the broadcast size.

        Unigrams and bigrams occur ``2 * num_tokens`` times in total, limiting how many reach it.
        """
        frequent = max(
            _MIN_FREQUENT_COUNT, math.ceil(2 * num_tokens / MAX_BROADCAST_WEIGHTS)
        )
        return cls(ShardRouter(num_shards), frequent)

    def send(
        self, keys: np.ndarray, weights: np.ndarray, counts: np.ndarray, are_words: bool
    ) -> Batches:
        keys = keys.view(np.int64)
        rows = {
            "key": keys,
            "weight": weights.astype(np.float32),
            "count": counts * are_words,
        }
        sort_order = sorting_order(keys)
        is_frequent = counts[sort_order] >= self.frequent
        if is_frequent.any():
            yield serialize_blocks(
                "frequent", [(0, take(rows, sort_order[is_frequent]))]
            )
        rare_rows = take(rows, sort_order[~is_frequent])
        yield self.route.send(
            "model", _assign_shards(rare_rows["key"], self.route), rare_rows
        )


@dataclass(frozen=True)
class BigramModel:
    """Stored weight blocks, the training token count (``tokens``) and vocabulary size (``words``).
    ``unknown_score``, the unknown word's log10 probability, is each token's starting score.
    """

    weights: DataFrame
    layout: WeightLayout
    tokens: int
    words: int
    unknown_score: float


def score_documents(docs: DataFrame, model: BigramModel) -> DataFrame:
    """Return the log10 probability (``score``) and ``perplexity`` of each ``doc_id``.

    Also returns ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the log10
    probability under a unigram baseline with add-one smoothing. A null or empty text is scored as
    just the end token. Rows that share an id are scored as parts of one document and summed.
    """
    route = model.layout.route
    blocks = (
        model.weights.filter("kind = 'frequent'").select("block").toArrow()["block"]
    )
    frequent = _WeightTable([deserialize_block(block.as_py()) for block in blocks])
    request_fn = partial(
        _request_weights,
        frequent=docs.sparkSession.sparkContext.broadcast(frequent),
        route=route,
    )
    requests = map_texts(
        select_document_texts(docs), request_fn, BLOCK_SCHEMA, _TEXT_BATCH_BYTES
    )
    copartitioned = route.deliver(
        model.weights.filter("kind = 'model'").union(requests)
    )

    partial_sums = route.deliver(
        map_shards(
            copartitioned, partial(_serve_weight_requests, route=route), BLOCK_SCHEMA
        )
    )
    totals = map_shards(partial_sums, _merge_partial_sums, _SUMS_SCHEMA)
    log_normaliser = math.log10(model.tokens + model.words + 1)
    score = F.col("weight") + F.col("n_tokens") * model.unknown_score
    return totals.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (F.col("log_counts") - F.col("n_tokens") * log_normaliser).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


class _WeightTable:
    def __init__(self, parts: list[Columns]):
        rows = concatenate([_EMPTY_WEIGHTS, *parts])
        self._rows = take(rows, sorting_order(rows["key"]))

    def add_up(
        self, keys: np.ndarray, doc_indices: np.ndarray, num_docs: int
    ) -> tuple[Columns, np.ndarray]:
        """Return per-document sums over the keys found in this table, and a mask of those keys."""
        positions = np.searchsorted(self._rows["key"], keys)
        found = positions < len(self._rows["key"])
        found[found] = self._rows["key"][positions[found]] == keys[found]
        positions = positions[found]
        doc_indices = doc_indices[found]
        counts = self._rows["count"][positions]
        is_word = counts > 0
        log_counts = np.bincount(
            doc_indices[is_word], np.log10(counts[is_word] + 1), num_docs
        )
        weights = np.bincount(doc_indices, self._rows["weight"][positions], num_docs)
        sums = {
            "n_known": np.bincount(doc_indices[is_word], minlength=num_docs),
            "log_counts": log_counts.astype(np.float64),
            "weight": weights.astype(np.float64),
        }
        return sums, found


def _request_weights(
    ids: np.ndarray, texts: list[bytes], frequent: Broadcast, route: ShardRouter
) -> Batches:
    """Sum the broadcast weights map-side and emit lookup requests for the remaining keys."""
    words, lengths = hash_tokens(texts)
    keys = (
        np.column_stack([words, hash_bigrams(np.roll(words, 1), words)])
        .ravel()
        .view(np.int64)
    )
    sort_order = sorting_order(keys)
    keys = keys[sort_order]
    doc_indices = np.arange(len(ids)).repeat(2 * lengths)[sort_order]
    sums, found = frequent.value.add_up(keys, doc_indices, len(ids))
    sums = {"doc_id": ids, "n_tokens": lengths} | sums
    yield route.send("sums", _assign_shards(scramble(ids), route), sums)
    requests = {"key": keys[~found], "doc_id": ids[doc_indices[~found]]}
    yield route.send("requests", _assign_shards(requests["key"], route), requests)


def _serve_weight_requests(
    _: int, arrivals: BlockStream, route: ShardRouter
) -> Batches:
    for sums in coalesce_blocks(_compute_partial_sums(arrivals)):
        yield route.send("sums", _assign_shards(scramble(sums["doc_id"]), route), sums)


def _compute_partial_sums(arrivals: BlockStream) -> Iterator[Columns]:
    """Yield partial sums by streaming requests against the shard's weights, which arrive first."""
    table = _WeightTable([])
    for kind, group in groupby(arrivals, itemgetter(0)):
        parts = map(itemgetter(1), group)
        if kind == "model":
            table = _WeightTable(list(parts))
        elif kind == "sums":
            yield from parts
        else:
            for requests in parts:
                ids, doc_indices = distinct(requests["doc_id"])
                sums, _ = table.add_up(requests["key"], doc_indices, len(ids))
                yield {"doc_id": ids, "n_tokens": np.zeros_like(ids)} | sums


def _merge_partial_sums(_: int, arrivals: BlockStream) -> Batches:
    totals: Columns = {}
    for batch in coalesce_blocks(map(itemgetter(1), arrivals)):
        sums = concatenate([totals, batch])
        totals["doc_id"], doc_indices = distinct(sums.pop("doc_id"))
        totals |= {
            name: np.bincount(doc_indices, values).astype(values.dtype)
            for name, values in sums.items()
        }
    yield pa.record_batch(totals)
