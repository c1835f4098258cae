"""Corpus-scale tokenization with a ``tokenizers`` vocabulary and a per-worker word cache.

Most words in a corpus are repeats. If a tokenizer discards whitespace and uses no context across
it, a text's token ids are the concatenation of its words' token ids. Each worker therefore caches
token ids by word and calls the library only on cache misses.
"""

import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from firmlake.llm.arrays import ranges
from firmlake.llm.word_table import MAX_WORD_BYTES, WordSpans, WordTable

_WORD_CACHE_BITS = 21
_WORDS_PER_CALL = 32
_WORD_SEPARATOR = b"\x01"

# Synthetic text used to detect whitespace-sensitive tokenizers.
_PROBE_TEXT = " It's  one,\ttwo .\n\n3 45\r\nÉté\x0b(x) 's\x0c語 z z "


class Tokens(NamedTuple):
    """Concatenated token ids for a batch of texts, with the token count of each text."""

    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def joined(cls, chunks: list["Tokens"], id_type: np.dtype) -> "Tokens":
        empty = cls(np.zeros(0, id_type), np.zeros(0, np.int64))
        return cls(*map(np.concatenate, zip(empty, *chunks)))

    @classmethod
    def from_column(
        cls, column: pa.Array | pa.ChunkedArray, id_type: np.dtype
    ) -> "Tokens":
        values = column.to_pylist()
        byte_lengths = np.fromiter(map(len, values), np.int64)
        return cls(
            np.frombuffer(b"".join(values), id_type), byte_lengths // id_type.itemsize
        )

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def column(self, id_type: np.dtype | str = "<u4") -> pa.Array:
        """Return one Arrow binary value per text, with ids as little-endian uint32 by default."""
        ids = self.ids.astype(id_type, copy=False)
        offsets = (np.append(self.starts, len(ids)) * ids.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(self.lengths), buffers)


class Vocabulary:
    """A tokenizer loaded once and broadcast, so executors do not need a copy of its file."""

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.size = max(tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if self.size <= 2**16 else "<u4")
        self._definition = spark.sparkContext.broadcast(tokenizer.to_str())

    def require_id(self, token_id: int) -> None:
        if not 0 <= token_id < self.size:
            raise ValueError(f"id {token_id} is not in the vocabulary")

    def encode(self, texts: list[bytes], end_id: int) -> Tokens:
        """Tokenize each UTF-8 text and append ``end_id`` to it.

        No other special tokens are added. Invalid UTF-8 bytes are decoded as U+FFFD.
        """
        ids, lengths = _get_worker_encoder(self._definition, self.id_type).encode(texts)
        return Tokens(np.insert(ids, np.cumsum(lengths), end_id), lengths + 1)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Produces the same ids as the tokenizer, caching them by word when that is safe."""

    def __init__(
        self, tokenizer: Tokenizer, id_type: np.dtype, bits: int = _WORD_CACHE_BITS
    ):
        self._tokenizer = tokenizer
        self._id_type = id_type
        self._capacity = 2**bits
        self._separator = self._ids(_WORD_SEPARATOR)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.by_word = all(
            self._ids(text)
            == [token for word in text.split() for token in self._ids(word)]
            for text in map(str.encode, [_PROBE_TEXT, *added_tokens])
        )

        # The cached token ids for word id n are _store[_offsets[n]:_offsets[n + 1]].
        self._table = WordTable(bits)
        self._offsets = np.zeros(self._capacity + 1, np.int64)
        self._store = np.zeros(0, id_type)

    def encode(self, texts: list[bytes]) -> Tokens:
        if not self.by_word:
            return self._one_by_one(texts)
        words = WordSpans(b" ".join(texts))
        step = self._capacity // 64
        n_words = len(words.starts)
        chunks = [
            np.arange(start, min(n_words, start + step))
            for start in range(0, n_words, step)
        ]
        ids, lengths = Tokens.joined(
            [self._encode_run(words, c) for c in chunks], self._id_type
        )
        text_starts = np.searchsorted(
            words.starts, np.cumsum([0, *(len(t) + 1 for t in texts)])
        )
        return Tokens(ids, np.diff(np.append(0, np.cumsum(lengths))[text_starts]))

    def _encode_run(self, words: WordSpans, indices: np.ndarray) -> Tokens:
        # Frequent words tend to appear early, so evict the newer half when the cache is full.
        if self._table.size + len(indices) > self._capacity:
            self._table.keep_first(self._capacity // 2)
        n_cached = self._table.size
        is_short = words.lengths[indices] <= MAX_WORD_BYTES
        short_idx = indices[is_short]
        long_idx = indices[~is_short]
        word_ids = np.empty_like(indices)
        word_ids[is_short], misses = self._table.number(words.keys(short_idx))

        # Long words are not cached: they get temporary word ids that the next chunk reuses.
        word_ids[~is_short] = self._table.size + np.arange(len(long_idx))
        self._remember(
            n_cached,
            self._together(words.spelled(np.append(short_idx[misses], long_idx))),
        )
        starts = self._offsets[word_ids]
        lengths = self._offsets[word_ids + 1] - starts
        return Tokens(self._store[ranges(starts, lengths)], lengths)

    def _remember(self, first_word_id: int, tokens: Tokens) -> None:
        start = self._offsets[first_word_id]
        end = self._offsets[first_word_id] + len(tokens.ids)
        if end > len(self._store):
            self._store = np.append(self._store, np.zeros(end, self._id_type))
        self._store[start:end] = tokens.ids
        self._offsets[first_word_id + 1 :][: len(tokens.lengths)] = start + np.cumsum(
            tokens.lengths
        )

    def _together(self, words: list[bytes]) -> Tokens:
        """Tokenize words in delimited batches, or individually if the delimiter is ambiguous."""
        delimiter = b" %b " % _WORD_SEPARATOR
        starts = range(0, len(words), _WORDS_PER_CALL)
        if len(self._separator) == 1:
            batches = [
                delimiter.join(words[i : i + _WORDS_PER_CALL]) + delimiter
                for i in starts
            ]
            ids = self._one_by_one(batches).ids
            word_ends = np.flatnonzero(ids == self._separator[0])
            if len(word_ends) == len(words):
                return Tokens(
                    np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
                )
        return self._one_by_one(words)

    def _one_by_one(self, texts: list[bytes]) -> Tokens:
        encoded = [np.array(self._ids(text), self._id_type) for text in texts]
        return Tokens.joined(
            [Tokens(ids, np.array([len(ids)])) for ids in encoded], self._id_type
        )

    def _ids(self, text: bytes) -> list[int]:
        texts = [text.decode(errors="replace")]
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: Broadcast, id_type: np.dtype) -> Encoder:
    """Return the worker's cached encoder, single-threaded by default as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_str(definition.value), id_type)
