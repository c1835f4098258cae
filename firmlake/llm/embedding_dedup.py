"""Find near-duplicate embeddings using multi-probe LSH on the E8 lattice.

Identical vectors are deduplicated first. Each distinct vector is then indexed in one cell of every
hash table and probes that cell and its nearest neighbours. Candidate pairs are verified by cosine
similarity, using matrix products in dense cells. A pair counts only in the first table where it
collides, so links are counted without materializing an edge list.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.lattice import LatticeHash
from firmlake.llm.links import UnionFind, KeyIndex, search_in_tiles, with_components
from firmlake.llm.workers import Batches, map_batches
from firmlake.operators.skew import salted_join
from firmlake.sources.scratch import materialize, materialize_and_release

_VECTOR_BATCH_SIZE = 1024
_MAX_TILE_ROWS = 2**15

# Switch from a dense grid to a list of pairs once less than this fraction are still candidates.
_SPARSE_FRACTION = 1 / 8

_IS_FINITE_NONZERO = """
    forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
    AND exists(embedding, x -> x != 0)
"""


def find_similar_vectors(
    embeddings_df: DataFrame,
    min_cosine: float = 0.9,
    hashing: LatticeHash = LatticeHash(),
    tile_numbers: int = 2**21,
) -> DataFrame:
    """Link ``embedding`` arrays whose double-precision cosine similarity is at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the smallest id in the connected component) and ``kept``. There are no false
    positives. With the default hashing, recall is about 99% at a similarity of 0.9 and close to
    100% at 0.95 and above, regardless of size.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    and neither are vectors of different lengths. Duplicate rows are linked to each other. Rows with
    a null id are dropped, and other columns are ignored.

    ``tile_numbers`` limits the number of vector elements on each side of a task's search.
    """
    vectors_df = embeddings_df.filter("vec_id IS NOT NULL").selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        f"IF({_IS_FINITE_NONZERO}, embedding, NULL) AS vector",
    )
    deduped_df = (
        vectors_df.filter("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    schema = f"{deduped_df.schema.toDDL()}, cells array<long>"
    hashed_df = materialize(
        map_batches(deduped_df, partial(_add_cells, hashing=hashing), schema)
    )

    num_vectors, avg_dim = hashed_df.agg(F.count("*"), F.avg(F.size("vector"))).first()
    tile_rows = min(_MAX_TILE_ROWS, max(1, int(tile_numbers / (avg_dim or 1))))
    num_shards = (
        2 * num_vectors * hashing.tables * (hashing.probes + 1) // tile_rows + 1
    )
    links_df = materialize_and_release(
        search_in_tiles(
            _build_search_entries(hashed_df, hashing, num_shards),
            _CosineSearch(hashing, min_cosine),
            "node long, root long, links long",
            tile_rows,
        )
    )

    link_counts_df = hashed_df.select("vector", "node", "copies").join(
        links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    return salted_join(
        vectors_df, with_components(link_counts_df, links_df), "vector", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id = coalesce(component_id, vec_id) AS kept",
    )


def _as_matrix(vectors: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as rows, with their norms. Exact rescaling prevents overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    return matrix, np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def _add_cells(batches: Batches, hashing: LatticeHash) -> Batches:
    """Add a ``cells`` column with each vector's own cell and probed cells for every hash table."""
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for length in lengths.unique():
            same_length = batch.filter(pc.equal(lengths, length))
            for start in range(0, len(same_length), _VECTOR_BATCH_SIZE):
                chunk = same_length.slice(start, _VECTOR_BATCH_SIZE)
                matrix, norms = _as_matrix(chunk["vector"])
                normalized = matrix / norms[:, None]
                cells = np.hstack(
                    [
                        hashing.cells(normalized, table)
                        for table in range(hashing.tables)
                    ]
                )
                yield chunk.append_column("cells", pa.array(list(cells)))


def _build_search_entries(
    hashed_df: DataFrame, hashing: LatticeHash, num_shards: int
) -> DataFrame:
    cells_per_table = hashing.probes + 1
    exploded_df = hashed_df.selectExpr(
        "node", "copies", "vector", "posexplode(cells) AS (visit, cell)"
    )
    return exploded_df.selectExpr(
        f"size(vector) * {num_shards}L + pmod(xxhash64(cell), {num_shards}) AS shard",
        f"explode(IF(visit % {cells_per_table} = 0, array(true, false), array(false))) AS resident",
        "node",
        "copies",
        "vector",
        f"visit div {cells_per_table} AS table_no",
        "cell",
    )


class _TileVectors:
    """The distinct vectors of a tile, sorted by id.

    Pairs are given as two index arrays: either equal-length lists, or a column and a row that
    broadcast to a grid.
    """

    def __init__(self, vectors: pa.ChunkedArray, hashing: LatticeHash):
        self._hashing = hashing
        self._matrix, self._norms = _as_matrix(vectors)
        self._is_decoded = np.zeros((hashing.tables, len(vectors)), bool)
        self._decoded = np.empty(
            (hashing.tables, hashing.probes + 1, len(vectors)), np.int64
        )

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lhs = self._matrix[left.ravel()]
        rhs = self._matrix[right.ravel()]
        dots = lhs @ rhs.T if left.ndim == 2 else np.einsum("ij,ij->i", lhs, rhs)
        return np.divide(dots, self._norms[left] * self._norms[right], out=dots)

    def first_meetings(
        self, query: np.ndarray, candidate: np.ndarray, mask: np.ndarray, table: int
    ) -> tuple[np.ndarray, ...]:
        """Return pairs in ``mask`` not already found in an earlier table or from the smaller id."""
        for prev_table in range(table):
            if np.count_nonzero(mask) < _SPARSE_FRACTION * mask.size:
                query, candidate, mask = _select_masked_pairs(
                    mask, query, candidate, mask
                )
            if not mask.size:
                return query, candidate
            seen = self._finds(query, candidate, prev_table) | self._finds(
                candidate, query, prev_table
            )
            mask = mask & ~seen
        seen_in_reverse = (candidate < query) & self._finds(candidate, query, table)
        return _select_masked_pairs(mask & ~seen_in_reverse, query, candidate)

    def _finds(
        self, query: np.ndarray, candidate: np.ndarray, table: int
    ) -> np.ndarray:
        """Check if the query probes the candidate's cell. Grids test each distinct cell once."""
        probed = self._cells(query, table)
        candidate_cells = self._cells(candidate, table)[0]
        if query.ndim == 1:
            return (probed == candidate_cells).any(axis=0)
        distinct_cells, cell_idx = np.unique(
            candidate_cells.ravel(), return_inverse=True
        )
        hits = (probed.reshape(len(probed), -1, 1) == distinct_cells).any(axis=0)
        query_is_column = query.shape[1] == candidate.shape[0] == 1
        return (
            hits.take(cell_idx, axis=1)
            if query_is_column
            else hits.T.take(cell_idx, axis=0)
        )

    def _cells(self, indices: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's own and probed cells along a new first axis. Decoding is cached."""
        uncached = np.unique(indices[~self._is_decoded[table, indices]])
        for start in range(0, len(uncached), _VECTOR_BATCH_SIZE):
            chunk = uncached[start : start + _VECTOR_BATCH_SIZE]
            normalized = self._matrix[chunk] / self._norms[chunk, None]
            self._decoded[table][:, chunk] = self._hashing.cells(normalized, table).T
        self._is_decoded[table, uncached] = True
        return self._decoded[table].take(indices, axis=1)


def _select_masked_pairs(
    mask: np.ndarray, *arrays: np.ndarray
) -> tuple[np.ndarray, ...]:
    return tuple(np.broadcast_to(array, mask.shape)[mask] for array in arrays)


@dataclass(frozen=True)
class _CosineSearch:
    """Searches one tile, returning each linked ``node`` with its ``root`` and ``links`` count."""

    hashing: LatticeHash
    min_cosine: float

    def __call__(self, _shard: int, residents: pa.Table, probes: pa.Table) -> pa.Table:
        entries = pa.concat_tables([residents, probes])
        nodes, first_idx, node_idx = np.unique(
            entries["node"].to_numpy(), return_index=True, return_inverse=True
        )
        vectors = _TileVectors(entries["vector"].take(first_idx), self.hashing)
        copies = entries["copies"].to_numpy()[first_idx]
        probe_tables = probes["table_no"].to_numpy()
        probed_cells = probes["cell"].to_numpy()

        union_find = UnionFind(len(nodes))
        link_counts = np.zeros(len(nodes), np.int64)
        cell_index = KeyIndex(residents["cell"].to_numpy())
        for table in np.unique(probe_tables).tolist():
            probe_rows = np.flatnonzero(probe_tables == table)
            for probe_idx, match_idx in cell_index.match_grids(
                probed_cells[probe_rows]
            ):
                query = node_idx[len(residents) + probe_rows[probe_idx]]
                candidate = node_idx[match_idx]
                is_similar = (vectors.cosines(query, candidate) >= self.min_cosine) & (
                    query != candidate
                )
                if is_similar.any():
                    query, candidate = vectors.first_meetings(
                        query, candidate, is_similar, table
                    )
                    union_find.link(query, candidate)
                    np.add.at(link_counts, query, copies[candidate])
                    np.add.at(link_counts, candidate, copies[query])
        is_linked = link_counts > 0
        return pa.table(
            {
                "node": nodes[is_linked],
                "root": nodes[union_find.roots[is_linked]],
                "links": link_counts[is_linked],
            }
        )
