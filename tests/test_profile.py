import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmlake.errors import MissingDataError
from firmlake.operators.profile import ProfileRule, build_company_profile
from firmlake.plans.gold import build_gold, gold_company_profile
from firmlake.schemas import GOLD_SCHEMA
from firmlake.sources.register import read_silver
from tests.support.brute_force import gold_of
from tests.support.build import companies, company, partner, partners
from tests.support.compare import assert_rows, get_physical_plan

CASES = {
    "both flags": ("A", ["49", "foreign"], ["03"], [(2, True, True)]),
    "the threshold is strict": ("A", ["49"], ["03"], [(1, False, False)]),
    "rows count, not people": ("A", ["22", "22"], ["03"], [(2, False, True)]),
    "null and case do not match": ("A", [None, "Foreign"], ["01"], [(2, False, False)]),
    "an unknown company stays": ("A", ["49", "22"], [], [(2, False, False)]),
    "no partners, no row": ("A", [], ["03"], []),
    "a key twice": (
        "A",
        ["49", "22"],
        ["03", "05"],
        [(2, False, True), (2, False, False)],
    ),
    "codes compare as text": ("A", ["49", "22"], ["3"], [(2, False, False)]),
    "flags are never null": ("A", [None], [None], [(1, False, False)]),
    "null keys group but do not join": (
        None,
        ["foreign", "49"],
        ["03"],
        [(2, True, False)],
    ),
}


@pytest.mark.parametrize(
    ("key", "roles", "sizes", "expected"), CASES.values(), ids=CASES
)
def test_gold_rules(spark, key, roles, sizes, expected):
    profile_df = build_company_profile(
        companies(spark, [company(key, size) for size in sizes]),
        partners(spark, [partner(key, role) for role in roles]),
    )
    assert profile_df.schema.simpleString() == GOLD_SCHEMA.simpleString()
    assert_rows(profile_df, [(key, *row) for row in expected])


KEYS = st.sampled_from(["1", "01", "2", "", None])


@settings(max_examples=15, deadline=None, database=None)
@given(
    company_rows=st.lists(st.builds(company, KEYS, st.sampled_from(["03", "3", None]))),
    partner_rows=st.lists(
        st.builds(partner, KEYS, st.sampled_from(["49", "foreign", None]))
    ),
)
def test_profile_matches_brute_force(spark, company_rows, partner_rows):
    profile_df = build_company_profile(
        companies(spark, company_rows), partners(spark, partner_rows)
    )
    assert_rows(profile_df, gold_of(company_rows, partner_rows))


def test_applies_custom_profile_rule(spark):
    rule = ProfileRule("tipo_socio", 3, size_code="05", partner_threshold=2)
    profile_df = build_company_profile(
        companies(spark, [company("A", "05"), company("B", "05")]),
        partners(spark, [partner("A", kind=3)] * 3 + [partner("B", "foreign")] * 2),
        rule,
    )
    assert_rows(profile_df, [("A", 3, True, True), ("B", 2, False, False)])


def test_plan_uses_column_pruning_and_partial_aggregation(spark, sample_register):
    plan = get_physical_plan(
        build_company_profile(*read_silver(spark, sample_register))
    )
    assert sorted(re.findall(r"ReadSchema: struct<(.*?)>", plan)) == [
        "cnpj:string,cod_porte:string",
        "cnpj:string,codigo_qualificacao_socio:string",
    ]
    assert "partial_count" in plan
    assert "Python" not in plan


def test_published_table_matches_job_result(spark, awkward_register):
    profile_df = gold_company_profile(spark, awkward_register)
    assert_rows(spark.table("gold_empresas"), profile_df)


def test_missing_silver_table_raises_error(spark, lake, tmp_path):
    lake.companies.replace(companies(spark, [company("A")]), "1")
    with pytest.raises(MissingDataError):
        build_gold(lake, "1")
    assert lake.gold.current() is None
    with pytest.raises(MissingDataError):
        gold_company_profile(spark, str(tmp_path))
