"""Economic groups (connected components) and the densely connected communities within them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.identifiers import extract_company_id
from firmlake.network.ownership import is_ownership_link, ownership_links
from firmlake.operators.companies import filter_identified_partners, drop_null_keys
from firmlake.operators.components import connected_components, label_components
from firmlake.operators.skew import HotKeys, broadcast_if_small, salted_join
from firmlake.sources.register import read_table
from firmlake.sources.scratch import cut_and_count, cut_and_measure, materialize

# Weights are fixed-point integers (millionths), so their sums do not depend on row order.
_WEIGHT_SCALE = 1_000_000
_TALLY_COLUMNS = ("votes", "pull", "held")


def _company_partner_edges(partners: DataFrame) -> DataFrame:
    return filter_identified_partners(partners).selectExpr(
        "cnpj", "struct(documento_socio, nome_socio) AS tie"
    )


def _with_singleton_groups(groups: DataFrame, partners: DataFrame) -> DataFrame:
    """Return every company and owner with its group id and size, defaulting to a singleton."""
    owner_id = F.when(is_ownership_link(), extract_company_id(F.col("documento_socio")))
    all_nodes = drop_null_keys(partners).select(
        F.explode(F.array("cnpj", owner_id)).alias("node")
    )
    return (
        all_nodes.dropna()
        .distinct()
        .join(groups, "node", "left")
        .selectExpr("node", "coalesce(component, node)", "coalesce(size, 1)")
    )


def group_companies(partners: DataFrame) -> DataFrame:
    """Group companies that are transitively connected by a shared partner or by ownership.

    Each partner's companies are linked in a star to the one with the smallest id, so a nominee in
    n companies adds n - 1 edges instead of one per pair.
    """
    memberships = _company_partner_edges(partners)
    star_centres = (
        memberships.groupBy("tie")
        .agg(F.min("cnpj").alias("anchor"), F.max("cnpj").alias("other"))
        .filter("anchor != other")
        .drop("other")
    )
    star_edges = salted_join(memberships, star_centres, "tie").selectExpr(
        "anchor AS src", "cnpj AS dst"
    )
    groups = connected_components(star_edges.unionByName(ownership_links(partners)))
    return _with_singleton_groups(groups, partners).toDF(
        "cnpj", "group_id", "group_size"
    )


def find_communities(
    partners: DataFrame, min_weight: float = 0.1, degree_threshold: int = 10
) -> DataFrame:
    """Detect communities by weighted label propagation on the bipartite company-``tie`` graph.

    A ``tie`` node connects a partner's companies, or an owner and its holdings. In each iteration,
    every ``tie`` takes the most frequent label among its companies. Every company then takes the
    label with the highest total edge weight, or stays a singleton if that is below ``min_weight``.

    The edges of a ``tie`` with k companies have weight 1 / (k - 1), scaled down proportionally for
    companies whose degree exceeds ``degree_threshold``. A nominee or a cooperative therefore still
    contributes, but cannot merge otherwise unrelated companies.

    Runs until convergence, re-evaluating only the neighbours of updated nodes. Labels cannot
    oscillate: every update either increases the total intra-community edge weight, or preserves it
    and lowers a label.
    """
    min_scaled_weight = min_weight * _WEIGHT_SCALE
    edges = materialize(_build_weighted_edges(partners, degree_threshold))
    # A company whose total edge weight is below the threshold always stays a singleton.
    eligibility = edges.groupBy("cnpj").agg(
        F.expr(f"sum(weight) >= {min_scaled_weight} AS may_join")
    )
    eligible = materialize(eligibility.filter("may_join").select("cnpj"))
    edges = materialize(salted_join(edges, eligible, "cnpj"))
    company_hot_keys = HotKeys.find(edges, "cnpj")
    tie_hot_keys = HotKeys.find(edges, "tie")
    tie_state = _LabelPropagationState(edges, tie_hot_keys, company_hot_keys, 0)
    company_state = _LabelPropagationState(
        edges, company_hot_keys, tie_hot_keys, min_scaled_weight
    )
    initial_labels = eligible.selectExpr(
        "cnpj", "cnpj AS label", "nullif(cnpj, cnpj) AS former"
    )
    updates, num_updates = company_state.move(initial_labels)
    while num_updates:
        updates, num_updates = company_state.choose_again(
            *tie_state.choose_again(updates, num_updates)
        )
    members = company_state.choices().filter(F.col("pull") >= min_scaled_weight)
    communities = label_components(
        members.selectExpr("cnpj AS node", "label AS leader")
    )
    return _with_singleton_groups(communities, partners).toDF(
        "cnpj", "community_id", "community_size"
    )


def _build_weighted_edges(partners: DataFrame, degree_threshold: int) -> DataFrame:
    """Build (``cnpj``, ``tie``, ``weight``) edges for every ``tie`` with more than one company."""
    ownership_edges = ownership_links(partners).selectExpr(
        "explode(array(src, dst)) AS cnpj", "xxhash64(src) AS tie"
    )
    partner_edges = _company_partner_edges(
        partners.filter(~is_ownership_link())
    ).selectExpr("cnpj", "xxhash64(tie) AS tie")
    edges = materialize(partner_edges.unionByName(ownership_edges).distinct())
    tie_degrees = (
        edges.groupBy("tie")
        .agg(F.count("*").alias("companies"))
        .filter("companies > 1")
    )
    hub_degrees = (
        edges.groupBy("cnpj")
        .agg(F.count("*").alias("ties"))
        .filter(f"ties > {degree_threshold}")
    )
    shared_edges = salted_join(edges, tie_degrees, "tie")
    weight_expr = (
        f"{_WEIGHT_SCALE} / (companies - 1) * coalesce({degree_threshold} / ties, 1)"
    )
    return (
        HotKeys.find(edges, "cnpj")
        .join(shared_edges, hub_degrees, "left")
        .selectExpr("cnpj", "tie", f"ceil({weight_expr}) AS weight")
    )


class _LabelPropagationState:
    """Label state for one side of the bipartite graph, stored as additive delta rows.

    Per node and label, ``votes`` sums to the neighbour count, ``pull`` to their edge weight, and
    ``held`` to 1 for the node's current label. Updates only append rows, so an iteration shuffles
    and stores only the changes. Recent deltas are compacted into the base state once carrying them
    between iterations has cost as much as a compaction.
    """

    def __init__(
        self,
        edges: DataFrame,
        node_hot_keys: HotKeys,
        neighbour_hot_keys: HotKeys,
        min_weight: float,
    ):
        self._bonds = edges
        self._by_voter = node_hot_keys
        self._by_neighbour = neighbour_hot_keys
        self._voter = node_hot_keys.column
        self._least_pull = min_weight
        zeros = (f"0L AS {name}" for name in _TALLY_COLUMNS)
        empty_state = edges.selectExpr(self._voter, "cnpj AS label", *zeros).limit(0)
        self._settled = self._recent = empty_state
        self._rows_until_folding = 0

    def move(self, updates: DataFrame) -> tuple[DataFrame, int]:
        """Relabel nodes from ``former`` to ``label``; return the checkpointed updates and count."""
        updates, num_updates = cut_and_count(updates)
        label_deltas = updates.selectExpr(
            self._voter, "stack(2, label, 0L, 0L, 1L, former, 0L, 0L, -1L)"
        )
        self._recent = self._recent.union(label_deltas.dropna())
        return updates, num_updates

    def choose_again(
        self, neighbour_updates: DataFrame, num_updates: int
    ) -> tuple[DataFrame, int]:
        """Assign nodes with an updated neighbour their highest-weight label, via :meth:`move`."""
        affected_edges = self._by_neighbour.join(
            self._bonds, broadcast_if_small(neighbour_updates, num_updates)
        )
        vote_deltas = affected_edges.selectExpr(
            self._voter, "stack(2, label, 1L, weight, 0L, former, -1L, -weight, 0L)"
        )
        previous_deltas = self._recent.withColumn("is_new", F.lit(False))
        deltas, (num_deltas, num_new) = cut_and_measure(
            previous_deltas.union(
                vote_deltas.dropna().withColumn("is_new", F.lit(True))
            )
            .groupBy(self._voter, "label")
            .agg(*_sums(), F.bool_or("is_new").alias("is_new")),
            "count(*)",
            "count_if(is_new)",
        )
        self._recent = deltas.drop("is_new")
        self._rows_until_folding -= num_deltas
        if self._rows_until_folding < 0:
            compacted = self._tallies(self._settled.union(self._recent))
            self._settled, self._recent = materialize(compacted), self._recent.limit(0)
            self._rows_until_folding = self._settled.count()

        active_nodes = broadcast_if_small(
            deltas.filter("is_new").select(self._voter).distinct(), num_new
        )
        updates = self.choices(active_nodes).filter(
            f"pull >= {self._least_pull} AND NOT choice <=> label"
        )
        return self.move(
            updates.selectExpr(self._voter, "choice AS label", "label AS former")
        )

    def choices(self, active_nodes: DataFrame | None = None) -> DataFrame:
        """Return each node's current ``label``, best label (``choice``) and its weight (``pull``).

        The best label has the highest weight, with the smallest label as the tie-breaker.
        """
        state = self._settled.union(self._recent)
        if active_nodes is not None:
            state = self._by_voter.join(state, active_nodes)
        return (
            self._tallies(state)
            .groupBy(self._voter)
            .agg(
                F.expr("min(IF(held > 0, label, NULL)) AS label"),
                F.expr("min(struct(-pull, label)).label AS choice"),
                F.expr("max(pull) AS pull"),
            )
        )

    def _tallies(self, state: DataFrame) -> DataFrame:
        return (
            state.groupBy(self._voter, "label")
            .agg(*_sums())
            .filter("votes > 0 OR held > 0")
        )


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _TALLY_COLUMNS]


def economic_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company with its economic group's id (the smallest member id) and size."""
    return group_companies(read_table(spark, data_dir, "socios"))


def company_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company with its business community's id (the smallest member id) and size."""
    return find_communities(read_table(spark, data_dir, "socios"))
