"""All rows defined here, including malformed and corrupt ones, are synthetic test data."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from firmlake.errors import FirmlakeError
from firmlake.functions.text import normalize_name, strip_accents
from firmlake.operators.profile import ProfileRule
from firmlake.quality.bronze_audit import reconcile, find_duplicate_files
from firmlake.quality.gold_audit import (
    draw_audit_sample,
    gold_audit_sample,
    quarantine_unrepairable_keys,
    build_repaired_profile,
)
from firmlake.quality.validation import validate_companies, write_validation_result
from firmlake.schemas import BRONZE_SCHEMA
from firmlake.sources.register import read_silver
from firmlake.sql import gold_of
from tests.support.build import (
    companies,
    company,
    bronze_rows,
    partner,
    partners,
    table,
)
from tests.support.compare import assert_rows, rows_of, run_sql


def test_accepted_and_quarantined_rows_reconcile_with_input_count(spark, tmp_path):
    valid_row = company("00000001")
    invalid_row = company("1", "3", capital=-1.0, name=" ")
    validated_df = validate_companies(
        companies(spark, [valid_row, invalid_row, invalid_row])
    )
    result = write_validation_result(validated_df, 3, str(tmp_path), "1")
    assert_rows(result.accepted, [valid_row])
    reasons = "bad_key,repeated_key,no_name,bad_capital,bad_size"
    assert_rows(result.quarantined, [(*invalid_row, reasons)] * 2)
    with pytest.raises(FirmlakeError, match="3 rows for 4"):
        write_validation_result(validated_df, 4, str(tmp_path), "2")


def test_duplicate_files_require_same_multiset_of_records(spark):
    lines_by_file = {
        "a": ["header", "x", "x", "y"],
        "b": ["other header", "", "x", " ", "x", "y"],
        "c": ["header", "x", "y", "x"],
        "d": ["header", "x", "y", "y"],
        "e": ["header", "y"],
        "f": ["header"],
        "g": ["header"],
    }
    rows = [
        row
        for name, lines in lines_by_file.items()
        for row in bronze_rows(name, "socio", "1", lines)
    ]
    rows += bronze_rows("h", "empresas", "1", lines_by_file["a"])
    assert_rows(
        find_duplicate_files(table(spark, BRONZE_SCHEMA, rows)),
        [
            ("socio", "1", "b", "1", "a", 3, True),
            ("socio", "1", "c", "1", "a", 3, False),
        ],
    )


def test_fresh_silver_load_reconciles_with_bronze(spark):
    bronze_df = table(
        spark,
        BRONZE_SCHEMA,
        bronze_rows("a", "empresas", "1", ["header", "1;;2062;49;0.1;03"]),
    )
    silver_df = companies(spark, [company("1", capital=0.1, name=None)])
    report_df = reconcile(bronze_df, silver_df, partners(spark, [partner("1")]))
    assert_rows(report_df, [("empresas", "1", 1, 1, 1, 0, 0, True)])


def test_normalizes_names_and_strips_accents(spark):
    expected = {
        " João  d'Ávila ": "JOAO D'AVILA",
        "Ç": "C",
        "Øł�": "ØŁ�",
        "": "",
        None: None,
    }
    names_df = table(spark, "name STRING", [(name,) for name in expected])
    assert_rows(
        names_df.select("name", normalize_name(strip_accents(F.col("name")))),
        expected.items(),
    )


def test_repair_applies_custom_rule_and_quarantines_unrepairable_keys(spark, tmp_path):
    unrepairable_rows = [
        partner(None),
        partner("0000?007"),
        partner("123456789"),
        partner(". ."),
    ]
    partners_df = partners(
        spark, [partner("7"), partner("00.000.007 ", role="37"), *unrepairable_rows]
    )
    rule = ProfileRule(foreign_marker="37", size_code="05", partner_threshold=0)
    repaired_df = build_repaired_profile(
        companies(spark, [company("007", " 5")]), partners_df, rule
    )
    assert_rows(repaired_df, [("00000007", 1, True, True)])
    assert_rows(
        quarantine_unrepairable_keys(partners_df, str(tmp_path), "1"), unrepairable_rows
    )


@pytest.mark.parametrize(
    "name", ["sample_register", "awkward_register", "empty_register"]
)
def test_audit_sample_draws_five_percent_of_each_stratum(spark, request, name):
    register = request.getfixturevalue(name)
    profile_sql = f"""SELECT cnpj, qtde_socios, flag_socio_estrangeiro, bool_or(doc_alvo)
                  FROM {gold_of("empresas", "socios")} WHERE cnpj IS NOT NULL GROUP BY ALL"""
    population = set(rows_of(run_sql(register, profile_sql)))
    stratum_sizes = Counter(row[2:] for row in population)
    sample = rows_of(gold_audit_sample(spark, register))
    assert len({row[:4] for row in sample} & population) == len(sample)
    assert Counter(row[2:] for row in sample) == {
        (*flags, size): math.ceil(size / 20) for flags, size in stratum_sizes.items()
    }


def test_audit_sample_is_uniform_and_independent_of_input_order(spark, sample_register):
    companies_df, partners_df = read_silver(spark, sample_register)
    sample = rows_of(draw_audit_sample(companies_df, partners_df))
    assert_rows(
        draw_audit_sample(companies_df.repartition(5), partners_df.repartition(3)),
        sample,
    )
    ((median,),) = rows_of(
        run_sql(sample_register, "SELECT median(DISTINCT cnpj) FROM socios")
    )
    assert 0.4 < sum(row[0] < median for row in sample) / len(sample) < 0.6
