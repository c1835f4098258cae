"""Test the graph operators against plain Python references such as breadth-first search."""

import math
import random
from collections import Counter, defaultdict
from unittest import mock

import pytest

from firmlake.network.ownership import find_beneficial_owners
from firmlake.operators import components, cycles, paths, rollup
from firmlake.operators.components import connected_components
from firmlake.operators.cycles import cyclic_components
from firmlake.operators.page_rank import page_rank
from firmlake.operators.paths import propagate_nearest_labels
from firmlake.operators.rollup import aggregate_descendants
from tests.support.build import ownership_row, partner, partners, settings, table
from tests.support.compare import assert_rows, get_physical_plan


def random_edges(num_nodes, num_edges):
    rng = random.Random(num_nodes)
    return {
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    }


GRAPHS = {
    "no links": set(),
    "only loops": {(0, 0), (1, 1)},
    "sparse": random_edges(150, 190),
    "dense": random_edges(30, 120),
    "rings in a row": {(n, n + 1) for n in range(35)}
    | {(n + 2, n) for n in range(0, 36, 3)},
    "hub in a ring with all": {edge for n in range(1, 40) for edge in [(0, n), (n, 0)]},
}


@pytest.fixture(params=GRAPHS.values(), ids=GRAPHS)
def links(request):
    return request.param


def create_edges_df(spark, edges):
    return table(spark, "src INT, dst INT", edges)


def get_nodes(edges):
    return {node for edge in edges for node in edge}


def distances_from(start, edges):
    successors = defaultdict(list)
    for src, dst in edges:
        successors[src].append(dst)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for dst in successors[node]:
            if dst not in distances:
                distances[dst] = distances[node] + 1
                queue.append(dst)
    return distances


def to_component_rows(members):
    return [
        (node, min(group), len(group))
        for node, group in members.items()
        if len(group) > 1
    ]


def test_connected_components(spark, links):
    undirected_edges = links | {(dst, src) for src, dst in links}
    expected = to_component_rows(
        {node: distances_from(node, undirected_edges) for node in get_nodes(links)}
    )
    assert_rows(connected_components(create_edges_df(spark, links)), expected)


def test_cyclic_components(spark, links):
    reachable = {node: distances_from(node, links) for node in get_nodes(links)}
    sccs = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    assert_rows(
        cyclic_components(create_edges_df(spark, links)), to_component_rows(sccs)
    )


HOLDINGS_OVER_RANDOM_GRAPH = (
    random_edges(40, 50)
    | {(-1, n) for n in range(0, 40, 2)}
    | {(-2, n) for n in range(0, 42, 3)}
    | {(-3, 5), (-2, 99)}
)


@pytest.mark.parametrize(
    "links",
    [*GRAPHS.values(), HOLDINGS_OVER_RANDOM_GRAPH],
    ids=[*GRAPHS, "holdings over a tangle"],
)
def test_aggregate_descendants(spark, links):
    expected = []
    for node in get_nodes(links):
        if descendants := {
            dst: distance
            for dst, distance in distances_from(node, links).items()
            if distance
        }:
            expected.append(
                (
                    node,
                    max(descendants.values()),
                    len(descendants),
                    sum(n * n for n in descendants),
                )
            )
    values_df = table(
        spark, "node INT, square BIGINT", [(n, n * n) for n in get_nodes(links)]
    )
    assert_rows(
        aggregate_descendants(create_edges_df(spark, links), values_df), expected
    )


def test_propagate_nearest_labels(spark, links):
    seeds = [1, 7, 20, 999]
    candidates_by_node = defaultdict(list)
    for seed in seeds:
        for node, distance in distances_from(seed, links).items():
            candidates_by_node[node].append((distance, seed))
    seeds_df = table(spark, "node INT, label INT", zip(seeds, seeds))
    labels_df = propagate_nearest_labels(create_edges_df(spark, links), seeds_df)
    assert_rows(
        labels_df,
        [(node, *min(candidates)) for node, candidates in candidates_by_node.items()],
    )


def test_page_rank(spark, links):
    out_degree, scores = Counter(src for src, _ in links), dict.fromkeys(
        get_nodes(links), 1.0
    )
    for _ in range(7):
        contributions = Counter()
        for src, dst in links:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {node: 0.15 + 0.85 * contributions[node] for node in scores}
    assert_rows(page_rank(create_edges_df(spark, links), passes=7), scores.items())


@pytest.fixture
def passes(monkeypatch):
    """Record graph operator iterations, each of which checkpoints one edge or node DataFrame."""
    recorder = mock.Mock()
    patch_targets = {components: "_simple", paths: "cut_and_measure"}
    patch_targets |= dict.fromkeys([cycles, rollup], "cut_and_count")
    for module, func_name in patch_targets.items():
        spy = mock.Mock(wraps=getattr(module, func_name))
        recorder.attach_mock(spy, module.__name__.split(".")[-1])
        monkeypatch.setattr(module, func_name, spy)
    return recorder.mock_calls


LONG_CHAIN = [(n, n + 1) for n in range(1_000)]


def test_connected_components_converges_quickly_on_long_chain(spark, passes):
    components_df = connected_components(create_edges_df(spark, LONG_CHAIN))
    assert_rows(components_df, [(node, 0, 1_001) for node in range(1_001)])
    assert len(passes) < 20


def test_label_propagation_converges_quickly_on_long_chain(spark, passes):
    labels_df = propagate_nearest_labels(
        create_edges_df(spark, LONG_CHAIN),
        table(spark, "node INT, label INT", [(3, 3)]),
    )
    assert_rows(labels_df, [(node, node - 3, 3) for node in range(3, 1_001)])
    assert len(passes) < 20


@pytest.mark.parametrize(
    "co_owners",
    [
        [(-2, -1), *((-1, n) for n in range(1_001))],
        [
            edge
            for n in range(1, 1_001)
            for edge in [(-2 * n, 1 - 2 * n), (1 - 2 * n, n)]
        ],
    ],
    ids=["one holding for all", "a holding for each"],
)
def test_label_propagation_converges_quickly_with_co_owners(spark, passes, co_owners):
    seeds_df = table(spark, "node INT, label INT", [(3, 3)])
    labels_df = propagate_nearest_labels(
        create_edges_df(spark, LONG_CHAIN + co_owners), seeds_df
    )
    assert_rows(labels_df, [(node, node - 3, 3) for node in range(3, 1_001)])
    assert len(passes) < 20


@pytest.fixture
def checkpoints(spark, monkeypatch):
    """Capture every intermediate DataFrame checkpointed by the graph operators."""
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    checkpoint = df_class.checkpoint

    def recording_checkpoint(df):
        checkpointed_dfs.append(checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(df_class, "checkpoint", recording_checkpoint)
    return checkpointed_dfs


def test_rollup_avoids_path_enumeration_on_long_chain(spark, checkpoints):
    edges_df = create_edges_df(spark, [(n, n + 1) for n in range(5_000)])
    totals_df = aggregate_descendants(edges_df, edges_df.selectExpr("dst AS node"))
    assert_rows(totals_df, [(n, 5_000 - n, 5_000 - n) for n in range(5_000)])
    assert sum(df.count() for df in checkpoints) < 3 * 5_000 * math.log2(5_000)


def test_rollup_avoids_path_enumeration_with_shared_holding_company(spark, checkpoints):
    edges_df = create_edges_df(spark, [*LONG_CHAIN, *((-1, n) for n in range(1_001))])
    totals_df = aggregate_descendants(
        edges_df, edges_df.selectExpr("dst AS node").distinct()
    )
    assert_rows(
        totals_df, [(-1, 1, 1_001), *((n, 1_000 - n, 1_000 - n) for n in range(1_000))]
    )
    assert sum(df.count() for df in checkpoints) < 5 * 1_000 * math.log2(1_000)


def test_rollup_avoids_path_enumeration_with_co_owners_and_nested_holding(
    spark, checkpoints
):
    chain_nodes = range(1_001)
    co_owners = [
        (-2, -1),
        *((-1, n) for n in chain_nodes),
        *((2_000 + n, n) for n in chain_nodes),
    ]
    edges_df = create_edges_df(spark, LONG_CHAIN + co_owners)
    totals_df = aggregate_descendants(
        edges_df, edges_df.selectExpr("dst AS node").distinct()
    )
    chain_totals = [(n, 1_000 - n, 1_000 - n) for n in range(1_000)]
    owner_totals = [(2_000 + n, 1_001 - n, 1_001 - n) for n in chain_nodes]
    assert_rows(
        totals_df, [(-2, 2, 1_002), (-1, 1, 1_001), *chain_totals, *owner_totals]
    )
    assert sum(df.count() for df in checkpoints) < 3 * 2_000 * math.log2(2_000)


def test_find_beneficial_owners_avoids_path_enumeration_on_long_chain(
    spark, checkpoints
):
    rows = [partner("00000000"), *(ownership_row(n, n + 1) for n in range(5_000))]
    owners_df = find_beneficial_owners(partners(spark, rows)).select(
        "cnpj", "distance", "via_cnpj"
    )
    assert_rows(owners_df, [(f"{n:08d}", n, "00000000") for n in range(1, 5_001)])
    assert sum(df.count() for df in checkpoints) < 3 * 5_000 * math.log2(5_000)


def test_partition_count_does_not_grow_across_iterations(spark, checkpoints):
    propagate_nearest_labels(
        create_edges_df(spark, LONG_CHAIN),
        table(spark, "node INT, label INT", [(3, 3)]),
    )
    partition_counts = [
        df.rdd.getNumPartitions() for df in checkpoints if "hops" in df.columns
    ]
    assert len(partition_counts) > 8 and max(partition_counts) == max(
        partition_counts[:3]
    )


def test_cyclic_components_converges_quickly_on_long_cycle(spark, passes):
    components_df = cyclic_components(create_edges_df(spark, [*LONG_CHAIN, (1_000, 0)]))
    assert_rows(components_df, [(node, 0, 1_001) for node in range(1_001)])
    assert len(passes) < 20


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "operator",
    [
        connected_components,
        lambda edges_df: aggregate_descendants(
            edges_df, edges_df.selectExpr("dst AS node")
        ),
        cyclic_components,
        lambda edges_df: propagate_nearest_labels(
            edges_df, edges_df.filter("dst = 0").toDF("node", "label")
        ),
    ],
    ids=["components", "totals", "cycles", "spread"],
)
def test_hub_edges_trigger_aqe_skew_join(spark, monkeypatch, operator):
    hub_df = spark.range(-1, 30_000, 1, 8).selectExpr(
        "IF(id < 0, id, 0) AS src", "id + 1 AS dst"
    )
    plans, checkpoint = [], type(hub_df).checkpoint

    def recording_checkpoint(df):
        checkpointed_df = checkpoint(df)
        plans.append(get_physical_plan(df))
        return checkpointed_df

    monkeypatch.setattr(type(hub_df), "checkpoint", recording_checkpoint)
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, small_partition_conf):
        operator(hub_df)
    assert any("skew=true" in plan for plan in plans)
