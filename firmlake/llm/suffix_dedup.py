"""Exact substring deduplication with a distributed sparse suffix array.

A *window* is any ``min_length`` consecutive bytes of a document; it is a duplicate if it also
occurs earlier. Sorting one suffix per byte would shuffle about 100 times the corpus size. Instead,
each window is anchored at its 16-byte substring with the minimum hash (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). Identical windows have identical anchors, and adjacent windows usually
share one, so only the suffixes at anchors are sorted, together with their preceding bytes. No
duplicate is missed, and all comparisons use the raw bytes.

1. Range-partition the suffixes by prefix using sampled splitters. Keys are salted to avoid skew, so
   a passage that occurs in a third of all documents is spread over many buckets.
2. Sort each bucket with multikey quicksort, forwards and backwards from the anchors. Two windows
   are identical if their longest common prefix (LCP) is long enough in both directions.
3. Compare windows across bucket boundaries. This is only needed for the few that share a prefix
   with a splitter, since no others can have a duplicate in another bucket.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.arrays import scramble
from firmlake.llm.blocks import (
    BLOCK_SCHEMA,
    BlockStream,
    Columns,
    ShardRouter,
    group_by_kind,
    map_shards,
    take,
)
from firmlake.llm.corpus import corpus_bytes, select_document_texts, deterministic_rand
from firmlake.llm.multikey_sort import common_prefix_lengths, multikey_argsort
from firmlake.llm.workers import Batches, in_portions, map_batches, map_texts
from firmlake.sources.scratch import materialize_and_release

ANCHOR_BYTES = 16
MAX_BUCKETS = 2**19

_MAX_SAMPLES = 2**20
_SAMPLES_PER_BUCKET = 64
_BYTES_READ_PER_SAMPLE = 1024
_WINDOW_BATCH_SIZE = 2**15
_SUFFIX_BATCH_SIZE = 2**17

_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "unsettled": pa.binary(),
    }
)


def remove_duplicate_spans(
    docs: DataFrame, min_length: int = 100, bucket_bytes: int = 2**22
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte window that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Overlapping occurrences count, and all matching is done on the original input. Returns one row
    per input row: ``doc_id``, ``n_bytes``, ``removed`` (the merged spans, as ascending ``start``
    and ``end`` byte offsets) and ``kept``, the remaining bytes. A span boundary may split a
    multi-byte character, so ``kept`` is binary.

    Null, empty and short texts are unchanged. Rows that share an id are treated as one document:
    neither is earlier, and the same spans are removed from both. ``bucket_bytes`` is the amount of
    text whose suffixes a task sorts at a time; it does not affect the result.
    """
    texts = select_document_texts(docs)
    spans = find_duplicate_spans(texts, min_length, bucket_bytes)
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list("end")).alias("ends"),
    )
    texts_with_spans = texts.withColumn("text", F.col("text").cast("binary")).join(
        spans_by_doc, "doc_id", "left"
    )
    schema = (
        "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary"
    )
    return map_batches(texts_with_spans, _remove_spans, schema).selectExpr(
        "doc_id",
        "n_bytes",
        "zip_with(starts, ends, (s, e) -> named_struct('start', s, 'end', e)) AS removed",
        "kept",
    )


def find_duplicate_spans(
    texts: DataFrame, min_length: int, bucket_bytes: int
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` of duplicate byte ranges, which may overlap."""
    if min_length <= ANCHOR_BYTES:
        raise ValueError(f"min_length must be over {ANCHOR_BYTES}")
    layout = _SuffixLayout(min_length)
    keys = _sample_splitters(texts, layout, bucket_bytes)
    splitters = texts.sparkSession.sparkContext.broadcast(keys)
    router = ShardRouter(len(keys) + 1)

    def partition_suffixes(ids: np.ndarray, text_batch: list[bytes]) -> Batches:
        for suffixes in layout.suffixes(ids, text_batch):
            bucket = np.searchsorted(splitters.value, layout.keys(suffixes), "right")
            yield router.send("suffixes", bucket, suffixes)

    buckets = router.deliver(map_texts(texts, partition_suffixes, BLOCK_SCHEMA, 2**24))
    search = partial(_search_bucket, layout=layout, splitters=splitters)
    results = materialize_and_release(
        map_shards(
            buckets, search, "doc_id long, start long, end long, unsettled binary"
        )
    )

    # Each bucket emits only its first occurrence of a window, which bounds these partitions' size.
    window_spec = Window.partitionBy("unsettled").orderBy("doc_id", "start")
    cross_bucket = results.where("unsettled IS NOT NULL").withColumn(
        "age", F.rank().over(window_spec)
    )
    spans = results.where("unsettled IS NULL").union(
        cross_bucket.where("age > 1").drop("age")
    )
    return spans.drop("unsettled")


@dataclass(frozen=True)
class _SuffixLayout:
    """Suffix extraction and record layout for windows of ``length`` bytes.

    A suffix record holds ``doc_id``, the ``anchor`` offset and a ``context`` row with the anchor in
    column :attr:`before`. It represents the windows that start between ``near`` and ``far`` bytes
    before the anchor; context bytes outside those windows are zeroed.
    """

    length: int

    @property
    def reach(self) -> int:
        """Maximum distance in bytes from the start of a window to its anchor."""
        return self.length - ANCHOR_BYTES

    @property
    def before(self) -> int:
        return 8 * math.ceil(self.reach / 8)

    @property
    def after(self) -> int:
        return 8 * math.ceil(self.length / 8)

    @property
    def key_type(self) -> str:
        return f"S{self.after + 8}"

    def keys(self, suffixes: Columns) -> np.ndarray:
        """Build the range-partitioning keys: each suffix's leading bytes followed by a salt."""
        salt = _salts(suffixes).view(np.uint8).reshape(-1, 8)
        return (
            np.hstack([suffixes["context"][:, self.before :], salt])
            .view(self.key_type)
            .ravel()
        )

    def suffixes(self, ids: np.ndarray, texts: list[bytes]) -> Iterator[Columns]:
        """Yield bounded batches of suffix records that cover every window exactly once."""
        padded = np.frombuffer(
            b"".join([bytes(self.before), *texts, bytes(self.after)]), np.uint8
        )
        offsets = np.cumsum([0, *map(len, texts)])
        if offsets[-1] < self.length:
            return
        changes, anchors = self._anchor_changes(padded[self.before : -self.after])

        first_overrun = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        bounds = np.sort(np.concatenate([changes, offsets[:-1], first_overrun]))
        doc_index = np.searchsorted(offsets[:-1], bounds[:-1], "right") - 1
        runs = np.flatnonzero(
            (bounds[:-1] < bounds[1:]) & (bounds[:-1] < first_overrun[doc_index])
        )

        contexts = sliding_window_view(padded, self.before + self.after)
        column = np.arange(-self.before, self.after)
        distance = np.arange(self.reach + 1)[:, None]
        start_masks = column >= -distance
        end_masks = column < self.length - distance
        for batch in np.array_split(runs, len(runs) // _SUFFIX_BATCH_SIZE + 1):
            anchor = anchors[np.searchsorted(changes, bounds[batch], "right") - 1]
            max_offset = anchor - bounds[batch]
            min_offset = anchor - bounds[batch + 1] + 1
            context = contexts[anchor]
            context *= (start_masks[max_offset] & end_masks[min_offset]).view(np.uint8)
            yield {
                "doc_id": ids[doc_index[batch]],
                "anchor": (anchor - offsets[doc_index[batch]]).astype(np.int32),
                "far": max_offset.astype(np.min_scalar_type(self.length)),
                "near": min_offset.astype(np.min_scalar_type(self.length)),
                "context": context,
            }

    def _anchor_changes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window start offsets at which the anchor changes, and the new anchors."""
        changes = []
        anchors = []
        position_mask = np.uint64(2**32 - 1)
        positions = np.arange(_WINDOW_BATCH_SIZE + self.reach, dtype=np.uint64)
        for start in range(0, len(data) - self.length + 1, _WINDOW_BATCH_SIZE):
            chunk = data[start : start + _WINDOW_BATCH_SIZE + self.length - 1]
            words64 = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=(1,))
            hashes = (scramble(words64[:-8]) + words64[8:]) * np.uint64(
                0x9E3779B97F4A7C15
            )

            # Pack the position into the low bits so that ties resolve to the leftmost minimum hash.
            minima = (hashes & ~position_mask) | positions[: len(hashes)]
            width = 1
            while width <= self.reach:
                step = min(width, self.reach + 1 - width)
                minima = np.minimum(minima[:-step], minima[step:])
                width = width + step
            changed = np.flatnonzero(np.append(True, minima[1:] != minima[:-1]))
            changes.append(start + changed)
            anchors.append(start + (minima[changed] & position_mask).astype(np.int64))
        return np.concatenate(changes), np.concatenate(anchors)


def _salts(suffixes: Columns) -> np.ndarray:
    return scramble(scramble(suffixes["doc_id"]) + suffixes["anchor"].astype(np.uint64))


def _sample_splitters(
    texts: DataFrame, layout: _SuffixLayout, bucket_bytes: int
) -> np.ndarray:
    """Sample sorted boundary keys that partition the suffixes into roughly equal buckets."""
    total_bytes = max(1, corpus_bytes(texts))
    n_buckets = min(MAX_BUCKETS, total_bytes // bucket_bytes + 2)
    target_samples = min(_MAX_SAMPLES, _SAMPLES_PER_BUCKET * n_buckets)
    fraction = min(1.0, target_samples * _BYTES_READ_PER_SAMPLE / total_bytes)
    sample_interval = max(
        1, int(2 * total_bytes * fraction / (layout.reach + 2) / target_samples)
    )

    def sample_keys(ids: np.ndarray, text_batch: list[bytes]) -> Batches:
        for suffixes in layout.suffixes(ids, text_batch):
            keys = layout.keys(take(suffixes, _salts(suffixes) % sample_interval == 0))
            yield pa.record_batch({"key": pa.array(keys.tolist(), pa.binary())})

    sample = map_texts(
        texts.where(deterministic_rand("doc_id") < fraction), sample_keys, "key binary"
    )
    keys = sample.limit(2 * _MAX_SAMPLES).toArrow()["key"].to_pylist()
    sorted_keys = np.sort(np.array(keys, layout.key_type))
    step = max(1, math.ceil(len(sorted_keys) / n_buckets))
    return sorted_keys[step::step].copy()


def _search_bucket(
    bucket: int, arrivals: BlockStream, layout: _SuffixLayout, splitters: Broadcast
) -> Batches:
    """Yield a bucket's duplicate spans, and its cross-bucket candidate windows as ``unsettled``."""
    suffixes = _find_candidate_suffixes(
        group_by_kind(arrivals)["suffixes"], layout, splitters.value, bucket
    )
    n_suffixes = len(suffixes["anchor"])
    if not n_suffixes:
        return
    doc_id = suffixes["doc_id"]
    anchor = suffixes["anchor"]
    context = suffixes["context"]
    position = np.unique(doc_id, return_inverse=True)[1] << 32 | anchor

    backward_context = context[:, layout.before - 1 :: -1].copy()
    order = multikey_argsort(backward_context)
    backward_lcp = np.append(0, common_prefix_lengths(backward_context[order]))
    backward_rank = np.argsort(order)

    # All windows of a suffix overlap at its anchor, so its duplicate windows form a single span.
    min_offset = np.full(n_suffixes, layout.length)
    max_offset = np.full(n_suffixes, -1)
    boundary_batches = []
    for offset in range(layout.reach + 1):
        rows = np.flatnonzero(
            (suffixes["near"] <= offset) & (offset <= suffixes["far"])
        )
        forward_group = np.cumsum(suffixes["shared"] < layout.length - offset)[rows]
        backward_group = np.cumsum(backward_lcp < offset)[backward_rank[rows]]
        is_duplicate = _is_later_occurrence(
            forward_group * (n_suffixes + 1) + backward_group, position[rows]
        )
        np.minimum.at(min_offset, rows[is_duplicate], offset)
        max_offset[rows[is_duplicate]] = offset

        boundary_rows = rows[
            ~is_duplicate & (suffixes["with_splitter"][rows] >= layout.length - offset)
        ]
        start = anchor[boundary_rows].astype(np.int64) - offset
        windows = context[boundary_rows, layout.before - offset :][:, : layout.length]
        columns = [
            doc_id[boundary_rows],
            start,
            start + layout.length,
            [row.tobytes() for row in windows],
        ]
        boundary_batches.append(pa.record_batch(columns, _SEARCH_RESULT_SCHEMA))
        if (
            offset == layout.reach
            or sum(map(len, boundary_batches)) > _WINDOW_BATCH_SIZE
        ):
            yield pa.concat_batches(boundary_batches)
            boundary_batches = []

    rows = np.flatnonzero(max_offset >= 0)
    starts, ends = _merge_spans(
        np.sort(position[rows] - max_offset[rows]),
        np.sort(position[rows] - min_offset[rows] + layout.length),
    )
    columns = [np.unique(doc_id)[starts >> 32], starts % 2**32, ends % 2**32]
    yield pa.record_batch(
        [*columns, pa.nulls(len(starts), pa.binary())], _SEARCH_RESULT_SCHEMA
    )


def _find_candidate_suffixes(
    suffixes: Columns, layout: _SuffixLayout, splitters: np.ndarray, bucket: int
) -> Columns:
    """Return the sorted suffixes whose LCP with a neighbour or splitter is long enough to match.

    Adds ``shared``, the LCP with the previous suffix, and ``with_splitter``, the longer LCP with
    either of the bucket's splitters.
    """
    forward_context = suffixes["context"][:, layout.before :]
    order = multikey_argsort(forward_context)

    def get_splitter_lcp(splitter_index: int, row: int) -> int:
        if not 0 <= splitter_index < len(splitters):
            return 0
        prefix = splitters[splitter_index : splitter_index + 1].view(np.uint8)[
            : layout.after
        ]
        return common_prefix_lengths(np.stack([prefix, forward_context[row]]))[0]

    lower_lcp = get_splitter_lcp(bucket - 1, order[0])
    upper_lcp = get_splitter_lcp(bucket, order[-1])
    lcp = np.concatenate(
        [[lower_lcp], common_prefix_lengths(forward_context[order]), [upper_lcp]]
    )
    required_lcp = layout.length - suffixes["far"][order]
    candidates = np.flatnonzero(np.maximum(lcp[:-1], lcp[1:]) >= required_lcp)

    # In sorted order, the LCP of two strings is the minimum LCP of the adjacent pairs between them.
    splitter_lcp = np.maximum(
        np.minimum.accumulate(lcp[:-1]), np.minimum.accumulate(lcp[:0:-1])[::-1]
    )
    candidate_lcp = np.minimum.reduceat(lcp, np.append(0, candidates + 1))[:-1]
    lcp_columns = {"shared": candidate_lcp, "with_splitter": splitter_lcp[candidates]}
    return take(suffixes, order[candidates]) | lcp_columns


def _is_later_occurrence(group_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    codes, unique_ids = pd.factorize(group_ids)
    first_positions = np.full(len(unique_ids), np.iinfo(np.int64).max)
    np.minimum.at(first_positions, codes, positions)
    return positions > first_positions[codes]


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. ``starts`` and ``ends`` must each be sorted."""
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def _remove_spans(batches: Batches) -> Batches:
    empty = np.zeros(0, np.int64)
    offsets_type = pa.list_(pa.int64())
    for batch in in_portions(batches, "text"):
        texts, all_starts, all_ends, deduplicated = (
            batch["text"].to_pylist(),
            [],
            [],
            [],
        )
        spans = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("starts", "ends")
        )
        for text, starts, ends in zip(texts, *spans):
            starts, ends = (
                (empty, empty) if starts is None else _merge_spans(starts, ends)
            )
            all_starts.append(starts)
            all_ends.append(ends)
            retained_ranges = zip([0, *ends.tolist()], [*starts.tolist(), len(text)])
            deduplicated.append(
                b"".join(text[start:end] for start, end in retained_ranges)
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": [len(text) for text in texts],
                "starts": pa.array(all_starts, offsets_type),
                "ends": pa.array(all_ends, offsets_type),
                "kept": deduplicated,
            }
        )
