"""Shuffle billions of small records as compressed columnar blocks.

With one Spark row per token or suffix, row overhead would far exceed the data. Instead, each task
serializes the records for a shard into a single binary value, column by column, and Spark shuffles
these blocks. The fan-out per task is bounded to keep blocks large; if there are more shards than
the fan-out allows, records are regrouped in one intermediate shuffle.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firmlake.llm.workers import Batches, map_batches, ship_package
from firmlake.sources.scratch import materialize_and_release, materialize_in_buckets

Columns = dict[str, np.ndarray]
BlockStream = Iterator[tuple[str, Columns]]

BLOCK_SCHEMA = "shard long, kind string, block binary"
FAN_OUT = 2048

_ARROW_BLOCK_SCHEMA = pa.schema(
    {"shard": pa.int64(), "kind": pa.string(), "block": pa.binary()}
)
_CODEC = pa.Codec("zstd", 1)
_CHUNK_BYTES = 2**25
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
}


def pack(columns: Columns) -> bytes:
    """Compress arrays of any lengths into one block. Inverse of :func:`deserialize_block`."""
    header, buffers = [], []
    for name, values in columns.items():
        encoding, planes = _to_byte_planes(values.ravel())
        buffers.append(_CODEC.compress(planes.ravel(), asbytes=True))
        header.append(
            (
                name,
                values.dtype.str,
                values.shape,
                encoding,
                planes.shape,
                len(buffers[-1]),
            )
        )
    return b"".join([json.dumps(header, separators=",:").encode(), b"\n", *buffers])


def deserialize_block(block: bytes) -> Columns:
    columns, offset = {}, block.index(b"\n") + 1
    for name, dtype, shape, encoding, planes_shape, compressed_size in json.loads(
        block[:offset]
    ):
        buffer = memoryview(block)[offset : offset + compressed_size]
        offset = offset + compressed_size
        raw = _CODEC.decompress(buffer, math.prod(planes_shape), asbytes=True)
        planes = np.frombuffer(raw, np.uint8).reshape(planes_shape)
        values = np.zeros(shape, dtype)
        if encoding == "whole":
            values.ravel().view(np.uint8)[:] = planes
        else:
            for byte_idx, plane in enumerate(planes):
                values.ravel().view(np.uint8)[byte_idx :: values.itemsize] = plane
        if encoding == "steps":
            np.cumsum(values, dtype=values.dtype, out=values.ravel())
        columns[name] = values
    return columns


def _to_byte_planes(values: np.ndarray) -> tuple[str, np.ndarray]:
    """Encode values for better compression and return the encoding name and the bytes.

    Bytes are grouped into planes by significance, dropping all-zero high planes. Sorted integers
    are delta-encoded first. Text and unsigned hashes repeat as whole values, so they are not split.
    """
    encoding = "planes"
    unsigned = values.view(f"u{values.itemsize}")
    if (
        values.itemsize > 1
        and values.dtype.kind != "f"
        and (values[1:] >= values[:-1]).all()
    ):
        encoding = "steps"
        unsigned = np.diff(unsigned, prepend=unsigned.dtype.type(0))
    elif values.dtype.kind in "ub":
        return "whole", values.view(np.uint8)
    num_planes = math.ceil(int(unsigned.max(initial=0)).bit_length() / 8)
    return (
        encoding,
        unsigned.view(np.uint8).reshape(-1, values.itemsize)[:, :num_planes].T.copy(),
    )


def concatenate(blocks: Iterable[Columns]) -> Columns:
    arrays_by_column = defaultdict(list)
    for block in blocks:
        for name, values in block.items():
            arrays_by_column[name].append(values)
    return {name: np.concatenate(values) for name, values in arrays_by_column.items()}


def coalesce_blocks(blocks: Iterator[Columns]) -> Iterator[Columns]:
    """Merge small blocks into larger chunks of bounded size."""

    def next_chunk() -> Iterator[Columns]:
        num_bytes = 0
        while num_bytes < _CHUNK_BYTES and (block := next(blocks, None)):
            num_bytes += sum(values.nbytes for values in block.values())
            yield block

    while records := concatenate(next_chunk()):
        yield records


def take(records: Columns, indices: np.ndarray) -> Columns:
    return {name: values[indices] for name, values in records.items()}


def group_by_kind(arrivals: BlockStream) -> dict[str, Columns]:
    """Concatenate a shard's incoming records by kind."""
    groups = groupby(arrivals, itemgetter(0))
    return {kind: concatenate(map(itemgetter(1), blocks)) for kind, blocks in groups}


def serialize_blocks(
    kind: str, shard_data: Iterable[tuple[int, Columns]]
) -> pa.RecordBatch:
    """Serialize each ``(shard, columns)`` pair into one block."""
    rows = [
        {"shard": shard, "kind": kind, "block": pack(columns)}
        for shard, columns in shard_data
    ]
    return pa.RecordBatch.from_pylist(rows, _ARROW_BLOCK_SCHEMA)


def write_blocks(blocks_df: DataFrame, path: str | None = None) -> DataFrame:
    """Write blocks in small row groups without recompressing, and release upstream shuffles."""
    return materialize_and_release(blocks_df, path, **_WRITE_OPTIONS)


def map_shards(
    blocks_df: DataFrame,
    func: Callable[[int, BlockStream], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``func`` once per shard with a stream of that shard's blocks, sorted by kind."""
    return _map_sorted_shards(blocks_df.repartition("shard"), func, schema)


def _map_sorted_shards(
    blocks_df: DataFrame,
    func: Callable[[int, BlockStream], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def process_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for shard, group in groupby(rows, lambda row: row[0].as_py()):
            yield from func(
                shard,
                (
                    (kind.as_py(), deserialize_block(data.as_py()))
                    for _, kind, data in group
                ),
            )

    return map_batches(
        blocks_df.sortWithinPartitions("shard", "kind"), process_partition, schema
    )


@dataclass(frozen=True)
class StoredShards:
    """Materialized blocks, bucketed by shard so they can be reused without a shuffle."""

    blocks: DataFrame
    buckets: int

    @classmethod
    def build(
        cls,
        blocks_df: DataFrame,
        func: Callable[[int, BlockStream], Batches],
        num_shards: int,
        path: str,
    ) -> "StoredShards":
        """Apply ``func`` to each of ``num_shards`` shards and store the resulting blocks."""
        max_buckets = int(
            blocks_df.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        num_buckets = min(num_shards, max_buckets)
        result_df = _map_sorted_shards(
            blocks_df.repartition(num_buckets, "shard"), func, BLOCK_SCHEMA
        )
        return cls(
            materialize_in_buckets(
                result_df, "shard", num_buckets, path, **_WRITE_OPTIONS
            ),
            num_buckets,
        )

    def meet(
        self, incoming_df: DataFrame, func: Callable[[int, BlockStream], Batches]
    ) -> DataFrame:
        """Like :func:`map_shards` over the stored and incoming blocks. Shards must fit in memory."""

        def process_shard(key: tuple[pa.Scalar], blocks: pa.Table) -> pa.Table:
            rows = sorted(
                zip(blocks["kind"].to_pylist(), blocks["block"]), key=itemgetter(0)
            )
            block_stream = (
                (kind, deserialize_block(data.as_py())) for kind, data in rows
            )
            return pa.Table.from_batches(
                func(key[0].as_py(), block_stream), _ARROW_BLOCK_SCHEMA
            )

        ship_package(incoming_df.sparkSession)

        # A union preserves partitioning when both inputs are partitioned the same way.
        combined_df = self.blocks.union(incoming_df.repartition(self.buckets, "shard"))
        return combined_df.groupBy("shard").applyInArrow(process_shard, BLOCK_SCHEMA)


@dataclass(frozen=True)
class ShardRouter:
    """Routes records to shards. Tasks call :meth:`send`; the plan must then :meth:`deliver`."""

    shards: int
    fan_out: int = FAN_OUT

    @property
    def _shards_per_relay(self) -> int:
        return math.ceil(self.shards / self.fan_out)

    def send(
        self, kind: str, shard_ids: np.ndarray, records: Columns
    ) -> pa.RecordBatch:
        """Serialize the rows of ``records`` into blocks keyed by their target shard or its relay."""
        shard_ids = shard_ids.astype(np.int32)
        if self._shards_per_relay == 1:
            return _partition_records(kind, shard_ids, records)
        return _partition_records(
            kind,
            shard_ids // self._shards_per_relay,
            records | {"bound_for": shard_ids},
        )

    def deliver(self, blocks_df: DataFrame) -> DataFrame:
        """Return blocks keyed by target shard, regrouping any that were sent to a relay."""
        if self._shards_per_relay == 1:
            return blocks_df
        return _map_sorted_shards(
            blocks_df.hint("rebalance", "shard"), _forward_blocks, BLOCK_SCHEMA
        )


def _partition_records(
    kind: str, shard_ids: np.ndarray, records: Columns
) -> pa.RecordBatch:
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    boundaries = np.flatnonzero(np.diff(shard_ids[order], prepend=-1, append=-1))
    groups = (order[start:stop] for start, stop in pairwise(boundaries))
    return serialize_blocks(
        kind, ((int(shard_ids[rows[0]]), take(records, rows)) for rows in groups)
    )


def _forward_blocks(_: int, arrivals: BlockStream) -> Batches:
    for kind, blocks in groupby(arrivals, itemgetter(0)):
        for records in coalesce_blocks(map(itemgetter(1), blocks)):
            yield _partition_records(kind, records.pop("bound_for"), records)
