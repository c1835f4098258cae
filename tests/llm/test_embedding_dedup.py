import math
from collections import Counter

import numpy as np
import pyarrow as pa

from firmlake.llm.embedding_dedup import _CosineSearch, find_similar_vectors
from firmlake.llm.lattice import NEIGHBOUR_STEPS, LatticeHash, nearest_points
from firmlake.llm.links import KeyIndex
from tests.llm.brute_force import connected_components, cosine_similar_pairs
from tests.llm.corpora import with_clashing_columns_and_null_row
from tests.support.build import table
from tests.support.compare import assert_rows


def create_embeddings_df(spark, rows):
    return table(spark, "vec_id long, embedding array<float>", rows)


def make_vectors_at_cosine(vectors, cosine, rng):
    """For each vector, return a random unit vector with the given cosine similarity to it."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_decoding_finds_the_nearest_lattice_point():
    vectors = np.random.default_rng(0).normal(0, 3, (2000, 8))
    points = nearest_points(vectors)
    assert len(NEIGHBOUR_STEPS) == 240
    assert (points.sum(axis=1) % 2 == 0).all() and (
        (points - points[:, :1]) % 1 == 0
    ).all()
    # A lattice point is the nearest if none of its neighbours is closer.
    assert ((vectors - points) @ NEIGHBOUR_STEPS.T <= 1 + 1e-12).all()


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((600, 64))
    neighbours = [
        make_vectors_at_cosine(base[:400], 0.901, rng),
        make_vectors_at_cosine(base[400:], 0.899, rng),
    ]
    vectors = np.concatenate([base, *neighbours]).tolist()
    expected_pairs = set(cosine_similar_pairs(vectors))
    duplicates = (
        find_similar_vectors(create_embeddings_df(spark, enumerate(vectors)))
        .filter("NOT kept")
        .collect()
    )
    assert len(expected_pairs) == 400 and all(row.n_links == 1 for row in duplicates)
    assert {(row.component_id, row.vec_id) for row in duplicates} <= expected_pairs
    assert len(duplicates) >= 0.95 * len(expected_pairs)


def test_counts_each_edge_once_when_dense_cluster_is_tiled(spark):
    rng = np.random.default_rng(2)
    cluster = make_vectors_at_cosine(np.ones((80, 16)), 0.99, rng)
    chain = [
        [math.cos(0.25 * step), math.sin(0.25 * step)] + [0.0] * 14
        for step in range(12)
    ]
    vectors = [
        *cluster.tolist(),
        *cluster[:5].tolist() * 3,
        *chain,
        *(-np.eye(16)[2:]).tolist(),
    ]
    edges = cosine_similar_pairs(vectors)
    degrees = Counter(node for edge in edges for node in edge)
    components = connected_components(range(len(vectors)), edges)
    result_df = find_similar_vectors(
        create_embeddings_df(spark, enumerate(vectors)), tile_numbers=16 * 50
    )
    assert_rows(
        result_df,
        [(i, degrees[i], components[i], i == components[i]) for i in components],
    )


def test_match_grids_are_bounded_and_contain_each_match_once():
    rng = np.random.default_rng(3)
    keys = rng.zipf(2, 1200)
    probe_keys = rng.zipf(2, 1100)
    match_counts = np.zeros((len(probe_keys), len(keys)), int)
    shapes = set()
    for probe_indices, key_indices in KeyIndex(keys).match_grids(probe_keys):
        np.add.at(match_counts, (probe_indices, key_indices), 1)
        shapes.add(np.broadcast_shapes(probe_indices.shape, key_indices.shape))
    assert np.array_equal(match_counts, probe_keys[:, None] == keys)
    assert set(map(len, shapes)) == {1, 2} and max(map(math.prod, shapes)) == 512**2


def test_decodes_dense_cluster_once_and_counts_each_colliding_pair_once(monkeypatch):
    # Cosine similarities within this cluster fall on both sides of the threshold.
    hasher, nodes = LatticeHash(), np.arange(700)
    unit_vectors = make_vectors_at_cosine(
        np.ones((len(nodes), 64)), 0.95, np.random.default_rng(4)
    )
    cells = np.stack(
        [hasher.cells(unit_vectors, table_no) for table_no in range(hasher.tables)]
    )
    collisions = np.any(
        [
            (table_cells[:, :, None] == table_cells[:, 0]).any(axis=1)
            for table_cells in cells
        ],
        axis=0,
    )
    adjacency = (
        (collisions | collisions.T)
        & (unit_vectors @ unit_vectors.T >= 0.9)
        & (nodes[:, None] != nodes)
    )

    def build_entries(cell_ids):
        table_no, node, _ = np.indices(cell_ids.shape).reshape(3, -1)
        vectors = pa.array(list(unit_vectors)).take(node)
        columns = [node, np.ones_like(node), vectors, table_no, cell_ids.ravel()]
        return pa.table(columns, ["node", "copies", "vector", "table_no", "cell"])

    decoded_counts = []
    original_decode = LatticeHash.cells

    def counting_decode(self, vectors, table_no):
        decoded_counts.append(len(vectors))
        return original_decode(self, vectors, table_no)

    monkeypatch.setattr(LatticeHash, "cells", counting_decode)
    result = _CosineSearch(hasher, 0.9)(
        0, build_entries(cells[:, :, :1]), build_entries(cells)
    )
    assert 0.3 < adjacency.mean() < 0.7
    assert result["links"].to_pylist() == adjacency.sum(axis=1).tolist()
    assert sum(decoded_counts) <= hasher.tables * len(nodes)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    extreme_rows = [(20, [3e38, 3e38]), (21, [1e-44, 1e-44])]
    rows = [*enumerate(invalid_vectors * 2), *extreme_rows, (22, [1.0, 1.0, 0.0])]
    result_df = find_similar_vectors(
        with_clashing_columns_and_null_row(
            create_embeddings_df(spark, rows + [(30, [-5.0])] * 2)
        )
    )
    singletons = [(i, 0, i, True) for i in (*range(12), 22)]
    assert_rows(
        result_df,
        singletons + [(20, 1, 20, True), (21, 1, 20, False)] + [(30, 1, 30, True)] * 2,
    )


def test_handles_empty_table(spark):
    assert find_similar_vectors(create_embeddings_df(spark, [])).isEmpty()
