from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmlake.errors import FirmlakeError
from firmlake.models import clustering
from firmlake.models.clustering import cluster_companies, company_clusters
from firmlake.models.shell_companies import (
    backtest,
    score_shell_companies,
    shell_company_scores,
)
from firmlake.models.size_codes import (
    impute_size_codes,
    score_upgrades,
    size_code_imputation,
    size_upgrade_propensity,
)
from firmlake.network.groups import (
    company_communities,
    find_communities,
    group_companies,
)
from firmlake.operators.timeline import Timeline
from firmlake.schemas import INSPECTIONS_SCHEMA, PARTNER_VERSIONS_SCHEMA
from firmlake.sources.register import read_silver, read_table
from firmlake.sql import deduplicate_companies, batch_sequence
from tests.support.build import (
    companies,
    company,
    parse_utc_timestamp,
    ownership_row,
    partner,
    partners,
    table,
)
from tests.support.compare import assert_rows, rows_of, run_sql

DEDUPLICATED_VERSIONS = deduplicate_companies("empresa_versions", "batch_id, cnpj")

# Reference SQL for each job's model-independent columns.
FIXED_COLUMNS = {
    size_code_imputation: f"""
        SELECT cnpj, CASE WHEN cod_porte IN ('01', '03', '05') THEN cod_porte END AS known_code
        FROM {deduplicate_companies("empresas")}""",
    size_upgrade_propensity: f"""
        SELECT a.cnpj, a.cod_porte,
               coalesce(a.cod_porte || b.cod_porte IN ('0103', '0105', '0305'), false) AS upgraded
        FROM {batch_sequence("empresa_versions")} v JOIN {DEDUPLICATED_VERSIONS} a ON a.batch_id = v.earlier
        LEFT JOIN {DEDUPLICATED_VERSIONS} b ON b.batch_id = v.batch_id AND b.cnpj = a.cnpj
        WHERE v.later IS NULL AND a.cod_porte IN ('01', '03')""",
    company_clusters: """
        SELECT cnpj, ln(max(capital_social)::DOUBLE) AS log_capital,
               ln(1 + (SELECT count(*) FROM socios s WHERE s.cnpj = e.cnpj)) AS log_partners
        FROM empresas e WHERE cnpj IS NOT NULL AND isfinite(capital_social) AND capital_social > 0
        GROUP BY cnpj""",
    shell_company_scores: "SELECT DISTINCT cnpj FROM empresas WHERE cnpj IS NOT NULL",
    company_communities: """
        SELECT cnpj FROM socios WHERE cnpj IS NOT NULL
        UNION SELECT left(documento_socio, 8) FROM socios
        WHERE cnpj IS NOT NULL AND tipo_socio = 1
          AND regexp_full_match(documento_socio, '[0-9]{14}')""",
}


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", ["awkward_register", "empty_register"])
@pytest.mark.parametrize("job", FIXED_COLUMNS, ids=lambda job: job.__name__)
def test_every_eligible_company_has_non_null_result(spark, request, job, name):
    register = request.getfixturevalue(name)
    result = job(spark, register).toArrow()
    expected = run_sql(register, FIXED_COLUMNS[job])
    assert_rows(result.select(expected.column_names), expected)
    for row in rows_of(result.drop_columns(expected.column_names)):
        assert None not in row
        assert all(0 <= value <= 1 for value in row if isinstance(value, float))


def test_imputation_beats_majority_class_baseline_on_held_out_companies(
    spark, sample_register
):
    result = impute_size_codes(*read_silver(spark, sample_register))
    labeled_rows = result.predictions.filter("known_code IS NOT NULL").collect()
    accuracy = np.mean([row.known_code == row.predicted_code for row in labeled_rows])
    assert result.quality == pytest.approx(accuracy)
    assert (
        accuracy
        > max(Counter(row.known_code for row in labeled_rows).values())
        / len(labeled_rows)
        + 0.2
    )
    assert np.mean([row.confidence for row in labeled_rows]) == pytest.approx(
        accuracy, abs=0.08
    )


def test_imputation_has_no_label_leakage(spark):
    other_companies = [
        company(str(n), "01" if n < 20 else "05", capital=10.0 ** (n // 20))
        for n in range(40)
    ]
    empty_partners_df = partners(spark, [])
    predictions = [
        impute_size_codes(
            companies(spark, [company("it", code, 5e9), *other_companies]),
            empty_partners_df,
        )
        .predictions.filter("cnpj = 'it'")
        .drop("known_code")
        for code in ("01", "03")
    ]
    assert_rows(*predictions)


def test_upgrade_scores_rank_latest_batch_without_leakage(spark, sample_register):
    versions_df = read_table(spark, sample_register, "empresa_versions")
    result = score_upgrades(versions_df)
    scores_by_label = defaultdict(list)
    for row in result.predictions.collect():
        scores_by_label[row.upgraded].append(row.score)
    auc = (
        np.sign(np.subtract.outer(scores_by_label[True], scores_by_label[False])).mean()
        + 1
    ) / 2
    assert auc > 0.7
    assert result.quality == pytest.approx(auc, abs=0.01)

    is_latest_batch = F.col("batch_id") == Timeline.of(versions_df).batch_ids[-1]
    upgraded_size_code = F.when(is_latest_batch, "05").otherwise(F.col("cod_porte"))
    relabeled_result = score_upgrades(
        versions_df.withColumn("cod_porte", upgraded_size_code)
    )
    assert_rows(
        relabeled_result.predictions.drop("upgraded"),
        result.predictions.drop("upgraded"),
    )


def test_clusters_are_compact_and_independent_of_partitioning(spark, sample_register):
    companies_df, partners_df = read_silver(spark, sample_register)
    rows = rows_of(cluster_companies(companies_df, partners_df))
    points, labels = np.array([row[1:3] for row in rows]), np.array(
        [row[3] for row in rows]
    )
    points /= points.std(axis=0)
    within_cluster_variance = sum(
        points[labels == n].var(axis=0).sum() * np.mean(labels == n) for n in range(8)
    )
    assert set(labels) == set(range(8))
    assert within_cluster_variance < 0.25 * points.var(axis=0).sum()
    assert_rows(
        cluster_companies(companies_df.repartition(7), partners_df.repartition(2)), rows
    )


@pytest.mark.parametrize(
    ("capitals", "segments"),
    [
        ([5.0] * 9, 1),
        ([1.0, 2.0, 2.0, 3.0], 3),
        ([1e30] + [1000.0 + n for n in range(12)], 8),
    ],
    ids=["one point", "three points", "a tight knot and an outlier"],
)
def test_uses_as_many_clusters_as_distinct_points_allow(spark, capitals, segments):
    companies_df = companies(
        spark, [company(str(n), capital=value) for n, value in enumerate(capitals)]
    )
    segments_df = (
        cluster_companies(companies_df, partners(spark, []))
        .select("segment")
        .distinct()
    )
    assert_rows(segments_df, [(n,) for n in range(segments)])


def test_empty_cluster_is_reseeded(spark):
    points_df = table(spark, "x DOUBLE, y DOUBLE", [(0.0, 0.0), (1.0, 0.0), (9.0, 0.0)])
    centroids, variance = clustering._refine_centroids(
        points_df, np.array([[0.0, 0.0], [99.0, 99.0]])
    )
    assert centroids.tolist() == [[0.5, 0.0], [9.0, 0.0]]
    assert variance == pytest.approx(0.5 / 3)


def test_clustering_raises_on_low_explained_variance(spark):
    companies_df = companies(spark, [company(str(n), capital=2.0**n) for n in range(9)])
    with pytest.raises(FirmlakeError, match="100% of the variance"):
        cluster_companies(companies_df, partners(spark, []), segments=1)


def test_each_shell_company_indicator_increases_score(spark):
    ids = [f"{number:08d}" for number in range(100)]
    (
        high_capital_id,
        circular_id,
        high_turnover_id,
        self_owned_id,
        shallow_chain_id,
        deep_chain_id,
        nominee_owned_ids,
    ) = (*ids[1:7], ids[50:])
    company_rows = [
        company(key, capital=1e12 if key == high_capital_id else 1000.0 + int(key))
        for key in ids
    ]
    partner_rows = [
        partner(key, name="NOMINEE" if key in nominee_owned_ids else f"OWNER {key}")
        for key in ids
    ]
    partner_rows += [
        ownership_row(200, 2),
        ownership_row(2, 200),
        ownership_row(4, 4),
        ownership_row(200, 301),
        ownership_row(304, 5),
        ownership_row(337, 6),
    ]
    partner_rows += [ownership_row(n, n + 1) for n in range(301, 337)] + [
        ownership_row(301, 6)
    ]
    version_rows = [
        (*partner(high_turnover_id, name=f"BUYER {batch_id}"), batch_id)
        for batch_id in "123"
    ]
    scores_df = score_shell_companies(
        companies(spark, company_rows),
        partners(spark, partner_rows),
        table(spark, PARTNER_VERSIONS_SCHEMA, version_rows),
    )
    expected = dict.fromkeys(ids, (57, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0))
    expected |= dict.fromkeys(nominee_owned_ids, (1, 0.3, 0.0, 1.0, 0.0, 0.0, 0.0))
    expected[high_turnover_id] = (51, 0.25, 0.0, 0.0, 0.0, 0.0, 1.0)
    expected[high_capital_id] = (52, 0.2, 1.0, 0.0, 0.0, 0.0, 0.0)
    expected[deep_chain_id] = (53, 0.1425, 0.0, 0.0, 38 / 40, 0.0, 0.0)
    expected[shallow_chain_id] = (54, 0.1071, 0.0, 0.0, round(5 / 7, 6), 0.0, 0.0)
    expected[circular_id] = (55, 0.1, 0.0, 0.0, 0.0, 1.0, 0.0)
    expected[self_owned_id] = (56, 0.05, 0.0, 0.0, 0.0, 0.5, 0.0)
    assert_rows(scores_df, [(key, *values) for key, values in expected.items()])


def test_backtest_uses_latest_conclusive_inspection(spark):
    scores_df = table(
        spark, "cnpj STRING, score DOUBLE", zip("abcd", [0.9, 0.5, 0.52, 0.0])
    )
    inspections = [
        ("b", 1, False),
        ("b", 2, True),
        ("b", 3, None),
        ("c", 1, True),
        ("c", 2, False),
    ]
    inspections += [
        ("d", 1, True),
        ("d", 1, True),
        ("unknown", 1, True),
        (None, 1, True),
    ]
    rows = [
        (key, parse_utc_timestamp(f"2025-03-0{day}"), finding)
        for key, day, finding in inspections
    ]
    expected = [
        (0.9, 1, 0, 0, None, 0.0),
        (0.5, 3, 2, 1, 0.5, 0.5),
        (0.0, 4, 3, 2, 2 / 3, 1.0),
    ]
    assert_rows(backtest(scores_df, table(spark, INSPECTIONS_SCHEMA, rows)), expected)


def test_separates_family_communities_linked_by_nominees_and_cooperatives(spark):
    families = [
        [f"{100 * family + n:08d}" for n in range(5)] for family in range(1, 41)
    ]
    unrelated_ids = [f"{9_000 + n:08d}" for n in range(30)]
    cooperative_id = "00000000"
    rows = [
        partner(key, name="NOMINEE")
        for key in unrelated_ids + [keys[2] for keys in families]
    ]
    for holding_id, *affiliate_ids in families:
        rows += [partner(key, name=f"MOTHER {holding_id}") for key in affiliate_ids[:3]]
        rows += [partner(key, name=f"FATHER {holding_id}") for key in affiliate_ids[1:]]
        rows += [
            partner(key, name=f"CHILD {holding_id}")
            for key in (affiliate_ids[0], affiliate_ids[3], cooperative_id)
        ]
        rows += [ownership_row(int(holding_id), int(key)) for key in affiliate_ids[:2]]
    rows += [partner(cooperative_id, name=f"MEMBER {n}") for n in range(300)]
    assert (
        group_companies(partners(spark, rows)).select("group_id").distinct().count()
        == 1
    )

    expected = [(key, keys[0], 5) for keys in families for key in keys]
    expected += [(key, key, 1) for key in [*unrelated_ids, cooperative_id]]
    assert_rows(find_communities(partners(spark, rows)), expected)


def test_label_propagation_continues_until_slowest_community_converges(spark):
    """The minimum label propagates along the chain by one company per iteration."""
    chain_ids = [f"{n:08d}" for n in range(13)]
    partner_rows = [
        partner(key, name=f"LINK {n}")
        for n in range(12)
        for key in chain_ids[n : n + 2]
    ]
    partner_rows += [partner(f"9{n:07d}", name=f"OTHER {n // 2}") for n in range(4_000)]
    communities_df = find_communities(partners(spark, partner_rows)).filter(
        "cnpj < '9'"
    )
    assert_rows(communities_df, [(key, chain_ids[0], 13) for key in chain_ids])


def test_converged_companies_are_not_checkpointed_every_iteration(spark, monkeypatch):
    partner_rows = [
        partner(f"{key:08d}", name=f"LINK {n}") for n in range(12) for key in (n, n + 1)
    ]
    partner_rows += [partner(f"9{n:07d}", name=f"OTHER {n // 2}") for n in range(2_000)]
    partners_df = partners(spark, partner_rows)
    checkpointed_dfs = []
    original_checkpoint = type(partners_df).checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(type(partners_df), "checkpoint", record_checkpoint)
    find_communities(partners_df)
    assert sum(df.count() for df in checkpointed_dfs) < 10 * 2_000
