"""Build connected components from near-neighbour hash tables without materialising all pairs.

As in a hash join, the *entries* of a search have a build side (flagged ``resident``) and a probe
side. Each shard is processed by one task, unless it is oversized, in which case it is split into
tiles that each hold a bounded slice of both sides. A task emits a spanning forest of the edges it
finds, so its output is no larger than its input.
"""

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.arrays import portions, ranges
from firmlake.llm.workers import ship_package
from firmlake.operators.components import connected_components
from firmlake.sources.scratch import materialize

_PAIRS_AT_ONCE = 2**14
_DENSE_PAIR_THRESHOLD = 256
_GRID_SIDE = 512


def search_in_tiles(
    entries: DataFrame,
    search_fn: Callable[[int, pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_rows: int,
) -> DataFrame:
    """Call ``search_fn(shard, build_rows, probe_rows)`` per tile, covering a shard's pairs once.

    ``entries`` must have ``shard``, the build-side flag ``resident``, the ``node`` id and any
    columns ``search_fn`` needs. Each side has up to about ``tile_rows`` rows and may be empty.
    """
    slice_counts = entries.groupBy("shard").agg(
        F.expr(f"count_if(resident) div {tile_rows} + 1 AS resident_slices"),
        F.expr(f"count_if(NOT resident) div {tile_rows} + 1 AS probe_slices"),
    )
    oversized_shards = materialize(
        slice_counts.filter("resident_slices > 1 OR probe_slices > 1")
    )
    salted = entries.join(oversized_shards, "shard", "left").selectExpr(
        *entries.columns,
        "pmod(xxhash64(node), coalesce(IF(resident, resident_slices, probe_slices), 1)) AS own",
        "explode(sequence(0, coalesce(IF(resident, probe_slices, resident_slices), 1) - 1)) AS met",
    )
    tiled = salted.selectExpr(
        *entries.columns,
        "IF(resident, own, met) AS resident_slice",
        "IF(resident, met, own) AS probe_slice",
    )

    def search_tile(key: tuple, rows: pa.Table) -> pa.Table:
        is_build_side = rows["resident"]
        return search_fn(
            key[0].as_py(),
            rows.filter(is_build_side),
            rows.filter(pc.invert(is_build_side)),
        )

    ship_package(entries.sparkSession)
    return tiled.groupBy("shard", "resident_slice", "probe_slice").applyInArrow(
        search_tile, schema
    )


class KeyIndex:
    """Sorted index from integer keys to row indices."""

    def __init__(self, keys: np.ndarray):
        self._rows = np.argsort(keys)
        self._keys = keys[self._rows]

    def matches(
        self, probe_keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the probe and row indices of all pairs with equal keys, in bounded batches."""
        if not len(self._keys):
            return
        starts = np.searchsorted(self._keys, probe_keys)
        hits = np.flatnonzero(self._keys.take(starts, mode="clip") == probe_keys)
        starts = starts[hits]
        counts = np.searchsorted(self._keys, probe_keys[hits], "right") - starts
        for batch in portions(counts, _PAIRS_AT_ONCE):
            yield np.repeat(hits[batch], counts[batch]), self._rows[
                ranges(starts[batch], counts[batch])
            ]

    def match_grids(
        self, probe_keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the same pairs as :meth:`matches` without materialising those of hot keys.

        Hot keys yield a column vector of probe indices and a row vector of row indices, which
        broadcast to a grid of bounded size.
        """
        keys, key_ids, probe_counts = np.unique(
            probe_keys, return_inverse=True, return_counts=True
        )
        starts = np.searchsorted(self._keys, keys)
        ends = np.searchsorted(self._keys, keys, "right")
        is_hot_key = probe_counts * (ends - starts) >= _DENSE_PAIR_THRESHOLD
        sparse_probes = np.flatnonzero(~is_hot_key[key_ids])
        for hits, row in self.matches(probe_keys[sparse_probes]):
            yield sparse_probes[hits], row

        sort_order = np.argsort(key_ids)
        probe_ends = np.cumsum(probe_counts)
        for key in np.flatnonzero(is_hot_key):
            probes = sort_order[probe_ends[key] - probe_counts[key] : probe_ends[key]]
            for column, row in product(
                _split_grid_axis(probes),
                _split_grid_axis(self._rows[starts[key] : ends[key]]),
            ):
                yield column[:, None], row[None, :]


def _split_grid_axis(indices: np.ndarray) -> list[np.ndarray]:
    return [
        indices[start : start + _GRID_SIDE]
        for start in range(0, len(indices), _GRID_SIDE)
    ]


class UnionFind:
    """Union-find over ``range(size)``. ``roots`` maps each element to the smallest in its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def with_components(nodes: DataFrame, forests: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id in each ``node``'s component of ``forests``."""
    components = connected_components(forests.selectExpr("node AS src", "root AS dst"))
    return nodes.join(components, "node", "left").select(
        *nodes.columns, F.coalesce("component", "node").alias("component_id")
    )
