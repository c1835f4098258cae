"""Flat binary token id files for training, with Elias-Fano encoded document boundaries.

Directory layout::

    manifest/          Parquet, one row per shard: name, first_doc_id, n_docs, n_tokens, start
    shards/NAME.ids    concatenated token ids of the shard's documents, little-endian
    shards/NAME.idx    a header, then document offsets and document ids as Elias-Fano sequences

Ordered by ``start``, the shards form a single token id array in ascending ``doc_id`` order. Each
task attempt writes to unique file names, and the manifest lists only the output that Spark commits,
so files from failed or duplicate attempts are never read.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.llm.arrays import portions
from firmlake.llm.corpus import select_document_texts
from firmlake.llm.elias_fano import EliasFano
from firmlake.llm.tokenizing import Tokens, Vocabulary
from firmlake.llm.workers import PORTION_BYTES, Batches, in_portions, map_batches
from firmlake.sources.filesystem import Folder
from firmlake.sources.landing import to_arrow_uri
from firmlake.sources.scratch import materialize

# Header fields: magic bytes, bytes per token id and the first document id.
_INDEX_HEADER = struct.Struct("<8sBq")
_INDEX_MAGIC = b"FLTOKEF1"

_SHARD_SCHEMA = (
    "name string, first_doc_id long, n_docs long, n_tokens long, shard_in_task long"
)
_DOCUMENT_BATCH_SIZE = 2**14
_TOKEN_BATCH_SIZE = 2**21


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    shard_tokens: int = 2**27,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, write the shards and return the manifest.

    A null or empty text is stored as just ``end_id``. Documents are never split across shards: a
    shard is closed after the chunk that brings it to ``shard_tokens``. Rows with duplicate ids are
    all stored, ordered by text. Raises ``FileExistsError`` if ``path`` already has a manifest.
    """
    vocabulary.require_id(end_id)
    spark = docs.sparkSession
    if Folder(spark, f"{path}/manifest").exists():
        raise FileExistsError(f"{path} already holds token files")
    texts = select_document_texts(docs).withColumn("text", F.col("text").cast("binary"))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    folder = _shard_folder(spark, path)

    def write_shards(batches: Batches) -> Batches:
        encoded_chunks = _encode_chunks(batches, vocabulary, end_id, shard_tokens)
        for shard_index, chunks in groupby(encoded_chunks, lambda chunk: chunk.shard):
            metadata = _write_shard(folder, chunks, vocabulary.id_type)
            yield pa.RecordBatch.from_pylist(
                [metadata | {"shard_in_task": shard_index}]
            )

    # The unpartitioned window is safe because it only processes one row per shard.
    shards = materialize(map_batches(sorted_texts, write_shards, _SHARD_SCHEMA))
    end_offset = F.sum("n_tokens").over(Window.orderBy("first_doc_id", "shard_in_task"))
    manifest = shards.withColumn("start", end_offset - F.col("n_tokens")).drop(
        "shard_in_task"
    )
    return materialize(manifest, f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the global token offset. ``ids`` is binary, with one little-endian uint32 per id.
    """
    shards = spark.read.parquet(f"{path}/manifest").select("name", "start")
    return map_batches(
        shards.repartition(max(1, shards.count())),
        partial(_read_shards, folder=_shard_folder(spark, path)),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenShard:
    """Random-access reader of one shard's documents, for data loaders. Does not require Spark."""

    def __init__(self, folder: str, name: str):
        self._files, root = fs.FileSystem.from_uri(folder)
        self._ids_path = f"{root}/{name}.ids"
        with self._files.open_input_stream(f"{root}/{name}.idx") as stream:
            index = stream.read()
        magic, self._id_bytes, self._first_doc_id = _INDEX_HEADER.unpack_from(index)
        if magic != _INDEX_MAGIC:
            raise ValueError(f"{name}.idx is not a token index")
        self._boundaries, doc_ids_offset = EliasFano.from_bytes(
            index, _INDEX_HEADER.size
        )
        self._doc_ids, _ = EliasFano.from_bytes(index, doc_ids_offset)

    def __len__(self) -> int:
        return self._doc_ids.count

    def __getitem__(self, document: int) -> np.ndarray:
        return self.ids(*self.offsets(document, document + 1))

    def doc_ids(self, start: int, stop: int) -> np.ndarray:
        return self._doc_ids.select(start, stop).view(np.int64) + self._first_doc_id

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the start offsets of documents in ``[start, stop)``, plus the final end offset."""
        return self._boundaries.select(start, stop + 1).view(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in the offset range ``[start, stop)``."""
        with self._files.open_input_file(self._ids_path) as stream:
            data = stream.read_at(
                (stop - start) * self._id_bytes, start * self._id_bytes
            )
        return np.frombuffer(data, f"<u{self._id_bytes}", stop - start)


class _EncodedChunk(NamedTuple):
    shard: int
    doc_ids: np.ndarray
    tokens: Tokens


def _shard_folder(spark: SparkSession, path: str) -> str:
    return to_arrow_uri(Folder(spark, f"{path}/shards").qualified_path)


def _encode_chunks(
    batches: Batches, vocabulary: Vocabulary, end_id: int, shard_tokens: int
) -> Iterator[_EncodedChunk]:
    token_count = 0
    for chunk in in_portions(batches, "text", min(PORTION_BYTES, shard_tokens)):
        tokens = vocabulary.encode(chunk["text"].to_pylist(), end_id)
        yield _EncodedChunk(
            token_count // shard_tokens, chunk["doc_id"].to_numpy().copy(), tokens
        )
        token_count += len(tokens.ids)


def _write_shard(
    folder: str, chunks: Iterable[_EncodedChunk], id_type: np.dtype
) -> dict:
    filesystem, root = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(root)
    name = uuid.uuid4().hex
    doc_ids = []
    lengths = [[0]]
    with filesystem.open_output_stream(f"{root}/{name}.ids") as stream:
        for chunk in chunks:
            stream.write(chunk.tokens.ids.tobytes())
            doc_ids.append(chunk.doc_ids)
            lengths.append(chunk.tokens.lengths)
    doc_ids = np.concatenate(doc_ids)
    offsets = np.cumsum(np.concatenate(lengths))
    with filesystem.open_output_stream(f"{root}/{name}.idx") as stream:
        stream.write(_INDEX_HEADER.pack(_INDEX_MAGIC, id_type.itemsize, doc_ids[0]))
        stream.write(EliasFano.encode(offsets).to_bytes())
        stream.write(EliasFano.encode(doc_ids - doc_ids[0]).to_bytes())
    return dict(
        name=name, first_doc_id=doc_ids[0], n_docs=len(doc_ids), n_tokens=offsets[-1]
    )


def _read_shards(batches: Batches, folder: str) -> Batches:
    for manifest_row in (row for batch in batches for row in batch.to_pylist()):
        shard = TokenShard(folder, manifest_row["name"])
        for start in range(0, len(shard), _DOCUMENT_BATCH_SIZE):
            stop = min(len(shard), start + _DOCUMENT_BATCH_SIZE)
            doc_ids = shard.doc_ids(start, stop)
            boundaries = shard.offsets(start, stop)
            for doc_slice in portions(np.diff(boundaries), _TOKEN_BATCH_SIZE):
                offsets = boundaries[doc_slice.start : doc_slice.stop + 1]
                tokens = Tokens(shard.ids(offsets[0], offsets[-1]), np.diff(offsets))
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[doc_slice],
                        "start": manifest_row["start"] + offsets[:-1],
                        "n_tokens": tokens.lengths,
                        "ids": tokens.column(),
                    }
                )
