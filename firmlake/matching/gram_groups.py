"""Executor-side helpers for the name similarity join: trigram hashing and candidate generation.

Two similar names can skip only a few trigrams in their sorted lists before each shared one. A block
that is too large for pairwise comparison is therefore split recursively on the next shared trigram,
and every similar pair stays together in at least one sub-block (Wang, Li and Feng, "Can we beat the
prefix filtering?", 2012).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmlake.functions.arrays import portions, ranges, scramble, sorting_order

# Trigrams that hash to the same slot are treated as equal. Collisions add candidates but drop none.
HASH_SLOTS = 2**20
MAX_SPLITS = 4

_SPLIT_PAIR_THRESHOLD = 24
_ROW_BATCH_SIZE = 2**16


def hash_trigrams(names: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each name's distinct trigrams, ordered by row."""
    code_points = np.frombuffer(
        "".join(names.to_pylist()).encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    lengths = pc.utf8_length(names).to_numpy().astype(np.int64)
    starts = ranges(np.cumsum(lengths) - lengths, lengths - 2)
    grams = pa.array(
        code_points[starts] << 42
        | code_points[starts + 1] << 21
        | code_points[starts + 2]
    ).dictionary_encode()
    packed = np.sort(
        np.arange(len(names)).repeat(lengths - 2) << 32 | grams.indices.to_numpy()
    )
    packed = packed[np.diff(packed, prepend=-1) > 0]
    return packed >> 32, scramble(grams.dictionary.to_numpy())[packed & 0xFFFFFFFF]


def to_binary_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive slices of ``values``, sized by ``lengths``, into an Arrow binary array."""
    offsets = (np.append(0, np.cumsum(lengths)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def generate_candidate_pairs(
    block: pa.Table, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield candidate ``name_id`` pairs (``a``, ``b``) whose first shared trigram is the block key.

    ``skipped`` is the number of trigrams before the key, and ``following`` holds one byte per
    subsequent trigram. A name can skip up to ``spare_a`` trigrams in total as the smaller side of a
    pair and ``spare_b`` as the larger side; -1 excludes it from that side.
    """
    ids, sizes, initial_skipped, max_skips_a, max_skips_b = (
        block[name].to_numpy()
        for name in ("name_id", "size", "skipped", "spare_a", "spare_b")
    )
    bitmaps = (
        _to_byte_array(block["bitmap"]).view(np.uint64).reshape(len(block), -1).T.copy()
    )
    suffix_bytes = _to_byte_array(block["following"])
    lengths = pc.binary_length(block["following"]).to_numpy()
    ends = np.cumsum(lengths)
    base_offsets = ends - lengths - initial_skipped
    max_skips = np.maximum(max_skips_a, max_skips_b)
    hamming_budget = (sizes * ((1 - threshold) / (1 + threshold)) * (1 + 1e-6)).astype(
        np.float32
    )

    def apply_bitmap_filter(
        rows_a: np.ndarray, rows_b: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> Iterator:
        bitmaps_b = bitmaps.take(rows_b, axis=1)
        budget_b = hamming_budget[rows_b]
        for chunk in portions(counts, _ROW_BATCH_SIZE):
            chunk_a = rows_a[chunk]
            repeats = counts[chunk]
            indices_b = ranges(starts[chunk], counts[chunk])
            slack = hamming_budget[chunk_a].repeat(repeats) + budget_b.take(indices_b)
            for word_a, word_b in zip(bitmaps, bitmaps_b):
                slack -= np.bitwise_count(
                    word_a[chunk_a].repeat(repeats) ^ word_b.take(indices_b)
                )
            matches = np.flatnonzero(slack >= 0)
            left = chunk_a[np.searchsorted(np.cumsum(repeats), matches, "right")]
            right = rows_b[indices_b[matches]]
            is_ordered = np.where(
                sizes[left] == sizes[right],
                ids[left] < ids[right],
                sizes[left] < sizes[right],
            )
            if is_ordered.any():
                yield pa.record_batch(
                    {"a": ids[left[is_ordered]], "b": ids[right[is_ordered]]}
                )

    def search_blocks(
        rows: np.ndarray,
        skipped: np.ndarray,
        keys: np.ndarray,
        parent_pair_counts: np.ndarray,
        depth: int,
    ) -> Iterator:
        """Compare or split each sub-block. Rows are sorted by ``keys`` (parent ID, suffix byte)."""
        block_ids = np.cumsum(np.diff(keys, prepend=keys[0]) > 0)
        is_a = skipped <= max_skips_a[rows]
        is_b = skipped <= max_skips_b[rows]
        count_a, count_b = (
            np.bincount(block_ids[mask], minlength=block_ids[-1] + 1)
            for mask in (is_a, is_b)
        )
        block_sizes = np.bincount(block_ids)
        pair_counts = count_a * count_b
        # True matches stay together in every sub-block, so splitting them only duplicates work.
        split_helps = (
            np.bincount(keys >> 8, is_a * count_b[block_ids], len(parent_pair_counts))
            <= 2 * parent_pair_counts
        )
        is_oversized = (pair_counts > _SPLIT_PAIR_THRESHOLD * block_sizes) & (
            depth < MAX_SPLITS
        )
        should_split = is_oversized[block_ids] & split_helps[keys >> 8]
        needs_more_overlap = (sizes[rows] - max_skips_a[rows] > depth + 1) & (
            len(suffix_bytes) > 0
        )
        should_compare = (
            is_a & (block_sizes[block_ids] > 1) & ~(should_split & needs_more_overlap)
        )
        starts_b = np.cumsum(count_b) - count_b
        yield from apply_bitmap_filter(
            rows[should_compare],
            rows[is_b],
            starts_b[block_ids[should_compare]],
            count_b[block_ids[should_compare]],
        )

        rows, skipped, block_ids = (
            rows[should_split],
            skipped[should_split],
            block_ids[should_split],
        )
        starts = base_offsets[rows] + skipped + depth
        fanout = np.minimum(max_skips[rows] - skipped + 1, ends[rows] - starts)
        for chunk in portions(np.bincount(block_ids), _ROW_BATCH_SIZE):
            indices = np.arange(*np.searchsorted(block_ids, [chunk.start, chunk.stop]))
            offsets = ranges(starts[indices], fanout[indices])
            parents = indices.repeat(fanout[indices])
            child_keys = block_ids[parents] << 8 | suffix_bytes[offsets]
            order = sorting_order(child_keys)
            offsets = offsets[order]
            child_rows = rows[parents[order]]
            if len(child_rows):
                yield from search_blocks(
                    child_rows,
                    offsets - base_offsets[child_rows] - depth,
                    child_keys[order],
                    pair_counts,
                    depth + 1,
                )

    all_rows = np.arange(len(block))
    return search_blocks(
        all_rows, initial_skipped, np.zeros_like(all_rows), np.array([np.inf]), 0
    )


def _to_byte_array(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), np.uint8)
