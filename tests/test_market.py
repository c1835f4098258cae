import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from firmlake.market.partners import partner_portfolio, build_portfolios
from firmlake.market.sketches import (
    approx_capital_quantiles,
    approx_distinct_partners,
    approx_heavy_keys,
    estimate_distinct_partners,
    find_heavy_hitters,
    sketch_partners,
)
from firmlake.market.targets import (
    build_lead_pages,
    target_company_export,
    top_targets_by_capital,
    merge_lead_pages,
)
from firmlake.operators.skew import ROWS_PER_TASK_SETTING
from tests.support.build import companies, company, partner, partners, settings
from tests.support.compare import (
    assert_rows,
    get_physical_plan,
    rows_of,
    shuffled_columns,
)
from tests.support.registers import read_rows, write_register


@pytest.fixture(params=["sample_register", "awkward_register", "empty_register"])
def register(request):
    return request.getfixturevalue(request.param)


def test_large_lead_is_paginated_without_losing_names(spark):
    names = [f"NAME {number:03d}" for number in range(200)]
    partner_rows = [partner("1", name=name) for name in names] + [
        partner("2", name=None)
    ] * 50
    companies_df = companies(spark, [company("1"), company("2")])
    pages_df = build_lead_pages(
        companies_df, partners(spark, partner_rows), names_per_page=20
    )
    assert max(len(row.partner_names) for row in pages_df.collect()) < 40
    assert_rows(
        merge_lead_pages(pages_df).select("cnpj", "partner_names"),
        [("1", names), ("2", [])],
    )


def test_export_writes_single_row_for_large_lead(spark, tmp_path):
    names = [f"NAME {number:05d}" for number in range(25_000)]
    tables = {
        "empresas": [company("01")],
        "socios": [partner("01", name=name) for name in names],
    }
    target_company_export(
        spark, write_register(tmp_path, tables), str(tmp_path / "export")
    )
    (folder,) = tmp_path.glob("export/data/*/*")
    exported_table = pq.read_table(folder, partitioning=None)
    assert_rows(exported_table, [("01", "ACME LTDA", 1000.0, 25_000, False, names)])


def test_top_ten_limit_is_applied_before_shuffle(spark, sample_register):
    assert "10, Partial" in get_physical_plan(
        top_targets_by_capital(spark, sample_register)
    )


def test_partner_rows_are_shuffled_once_for_company_join(spark, sample_register):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffles = shuffled_columns(partner_portfolio(spark, sample_register))
    assert sum({"cnpj", "nome_socio"} <= columns for columns in shuffles) == 1


@pytest.mark.parametrize("rows_per_task", ["5", "1000"])
def test_portfolios_handle_nulls_duplicates_and_skew(spark, rows_per_task):
    company_rows = [
        company("1"),
        company("1", "01", 5000.0),
        company("2", capital=None),
        company(None),
    ]
    # The names and document numbers are synthetic.
    partner_rows = [partner("1")] * 30 + [partner("1", name="")] + [partner(None)] * 9
    partner_rows += [
        partner("2"),
        partner("2", name=None),
        partner("3"),
        partner("3", role="22"),
    ]
    partner_rows += [partner("3", document=None), partner("3", document="")]
    with settings(spark, {ROWS_PER_TASK_SETTING: rows_per_task}):
        assert_rows(
            build_portfolios(
                companies(spark, company_rows), partners(spark, partner_rows)
            ),
            [
                ("***000001**", "ANA", 3, 2, 2, 5000.0),
                ("***000001**", "", 1, 1, 1, 5000.0),
                ("", "ANA", 1, 0, 0, None),
            ],
        )


def test_distinct_partner_estimates(spark, register):
    partners_by_batch = defaultdict(list)
    for row in read_rows(register, "socio_versions"):
        partners_by_batch[row["batch_id"]].append(
            (row["documento_socio"], row["nome_socio"])
        )
    result = rows_of(approx_distinct_partners(spark, register))
    assert [row[:2] for row in result] == sorted(
        (key, len(rows)) for key, rows in partners_by_batch.items()
    )
    seen_partners = set()
    for batch_id, _, estimate, cumulative_estimate in result:
        batch_partners = {
            pair for pair in partners_by_batch[batch_id] if None not in pair
        }
        seen_partners |= batch_partners
        assert (estimate, cumulative_estimate) == pytest.approx(
            (len(batch_partners), len(seen_partners)), rel=0.03, abs=1
        )


def test_sketches_estimate_high_and_zero_cardinality(spark):
    versions_df = spark.range(1_000_000).selectExpr(
        "IF(id < 400000, 'a', 'b') AS batch_id",
        "IF(id < 400000, NULL, string(id % 1000)) AS documento_socio",
        "string(id DIV 1000) AS nome_socio",
    )
    zero_cardinality_row, high_cardinality_row = rows_of(
        estimate_distinct_partners(sketch_partners(versions_df))
    )
    assert zero_cardinality_row == ("a", 400_000, 0, 0)
    assert high_cardinality_row[1:] == pytest.approx((600_000,) * 3, rel=0.03)


def test_quantile_estimates_are_input_values_within_rank_error(spark, register):
    capitals_by_legal_form = defaultdict(list)
    for row in read_rows(register, "empresas"):
        if row["capital_social"] is not None and math.isfinite(row["capital_social"]):
            capitals_by_legal_form[row["natureza_juridica"]].append(
                row["capital_social"]
            )
    result = rows_of(approx_capital_quantiles(spark, register))
    assert (
        len({row[:2] for row in result})
        == len(result)
        == 6 * len(capitals_by_legal_form)
    )
    for legal_form, percentile, count, estimate in result:
        values = sorted(capitals_by_legal_form[legal_form])
        assert count == len(values) and estimate in values
        assert bisect_right(values, estimate) >= math.floor(
            (percentile / 100 - 0.001) * count
        )
        assert bisect_left(values, estimate) < math.ceil(
            (percentile / 100 + 0.001) * count
        )


def test_heavy_keys(spark, register):
    rows = read_rows(register, "socios")
    expected = [
        (column, value, count, len(rows))
        for column in ("cnpj", "documento_socio")
        for value, count in Counter(row[column] for row in rows).items()
        if value is not None and count * 500 >= len(rows)
    ]
    assert_rows(approx_heavy_keys(spark, register), expected)


def test_finds_heavy_hitters_at_threshold_regardless_of_partition_distribution(spark):
    values_df = spark.range(0, 500_000, 1, 40).selectExpr(
        """CASE WHEN id % 500 = 0 THEN 'scattered' WHEN id <= 1002 THEN 'bunched'
                ELSE string(id) END AS value"""
    )
    expected = [("value", name, 1_000, 500_000) for name in ("bunched", "scattered")]
    assert_rows(find_heavy_hitters(values_df, ["value"]), expected)
