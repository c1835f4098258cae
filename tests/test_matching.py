"""All names and documents here, including malformed ones, are synthetic test data."""

import random
import string
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from firmlake.matching import company_names
from firmlake.matching.company_names import similar_company_names, find_similar_names
from firmlake.matching.identity import (
    MEMBERSHIP_KEY,
    partner_identity_resolution,
    resolve_identities,
)
from firmlake.matching.sql import ALL_SIMILAR_NAMES
from firmlake.schemas import PARTNER_VERSIONS_SCHEMA
from tests.support.build import companies, company, partner, partners, table
from tests.support.compare import assert_rows, rows_of, run_sql, stage_totals
from tests.support.registers import write_register


@pytest.fixture(params=["sample_register", "awkward_register", "empty_register"])
def register(request):
    return request.getfixturevalue(request.param)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_similar_names_match_reference_sql(spark, register):
    assert_rows(
        similar_company_names(spark, register), run_sql(register, ALL_SIMILAR_NAMES)
    )


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_finds_all_pairs_across_name_lengths_and_at_threshold(spark, threshold):
    text = "".join(chr(0x4E00 + n) for n in range(160))
    names = [text[start:end] for start in (0, 1, 3) for end in range(start + 3, 160)]
    trigrams = {
        f"{n:04d}": set(zip(name, name[1:], name[2:])) for n, name in enumerate(names)
    }
    pairs = [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(trigrams.items(), 2)
    ]
    companies_df = companies(
        spark, [company(key, name=name) for key, name in zip(trigrams, names)]
    )
    assert_rows(
        find_similar_names(companies_df, threshold),
        [pair for pair in pairs if pair[2] >= threshold],
    )


@pytest.mark.parametrize("count", [2_000, 4_000])
def test_common_business_terms_produce_few_candidates(spark, count):
    rng = random.Random(0)
    words = ["".join(rng.choices(string.ascii_uppercase, k=10)) for _ in range(count)]
    rows = [
        (n, 1, f"{word} EMPREENDIMENTOS IMOBILIARIOS LTDA")
        for n, word in enumerate(words)
    ]
    names_df = table(spark, "name_id INT, count INT, name STRING", rows)
    ranked_df = company_names._rank_trigrams(names_df)
    assert company_names._candidates(ranked_df, 0.8).count() < count / 10


def test_names_sharing_only_rarest_word_produce_few_candidates(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices(string.ascii_uppercase, k=12)) for _ in range(140)]
    names = [
        f"{surname} {industry}" for surname in words[:100] for industry in words[100:]
    ]
    rows = [(n, 1, name) for n, name in enumerate(names)]
    names_df = table(spark, "name_id INT, count INT, name STRING", rows)
    ranked_df = company_names._rank_trigrams(names_df)
    assert company_names._candidates(ranked_df, 0.8).count() < len(names) / 10


def test_long_names_produce_few_candidates(spark):
    rng = random.Random(0)
    rows = [(n, 1, "".join(rng.choices("ABCDEFGHIJKL", k=1_500))) for n in range(100)]
    names_df = table(spark, "name_id INT, count INT, name STRING", rows)
    ranked_df = company_names._rank_trigrams(names_df)
    assert company_names._candidates(ranked_df, 0.8).count() < 10


@pytest.mark.parametrize("names_per_tile", [300, 400_000])
def test_finds_all_pairs_when_every_trigram_is_frequent(
    spark, monkeypatch, names_per_tile
):
    monkeypatch.setattr(company_names, "_NAMES_PER_TILE", names_per_tile)
    rng = random.Random(0)
    names = ["".join(rng.choices("ABC", k=rng.randint(3, 24))) for _ in range(2_000)]
    trigrams = {
        f"{n:04d}": set(zip(name, name[1:], name[2:])) for n, name in enumerate(names)
    }
    pairs = (
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(trigrams.items(), 2)
    )
    companies_df = companies(
        spark, [company(key, name=name) for key, name in zip(trigrams, names)]
    )
    assert_rows(
        find_similar_names(companies_df), [pair for pair in pairs if pair[2] >= 0.8]
    )


def test_pairs_of_frequent_names_are_distributed_across_tasks(spark):
    names = ["PADARIA CENTRAL DO BAIRRO LTDA", "PADARIA CENTRAL DO BAIRRO LTDA."]
    companies_df = companies(
        spark, [company(str(n), name=names[n % 2]) for n in range(3_000)]
    )
    pairs_df = (
        find_similar_names(companies_df)
        .withColumn("task", F.spark_partition_id())
        .filter("similarity < 1")
    )
    pairs_per_task = [
        row["count"] for row in pairs_df.groupBy("task").count().collect()
    ]
    assert (
        sum(pairs_per_task) == 1_500**2
        and max(pairs_per_task) < sum(pairs_per_task) / 2
    )


EQUIVALENT_PARTNER_GROUPS = [
    {
        ("***123456**", "JOÃO CONCEIÇÃO ARAÚJO"),
        ("***123456**", " João  Conceição Araújo"),
        ("***123456**", "JOAO; CONCEICAO ARAUJO"),
        ("***123456**", "JOÃO CONSEIÇÃO ARAÚJ"),
        ("***123456**", "JO�O CONCEI��O ARA�JO"),
        (" ***123456**", "JOÃO CONCEIÇÃO ARAÚJO"),
        ("123456", "JOÃO CONCEIÇÃO ARAÚJO"),
        (None, "JOÃO CONCEIÇÃO ARAÚJO"),
    },
    {("***123456**", "MARIA DAS DORES")},
    {("***123456**", None)},
    {("***654321**", "MARIA DAS DORES"), ("***654321**", None), ("***654321**", "  ")},
    {(None, "MARIA DAS DORES")},
    {("***111111**", "ANA")},
    {("***111111**", "IVA")},
    {
        ("***999999**", "BJØRN HALVORSEN"),
        (None, "BJØRN HALVORSEN"),
        (None, "BJØRN HALVORSON"),
    },
    {("***999999**", "KENJI NAKAMURA")},
    {
        ("12345678000190", "ACME LTDA"),
        ("12345678000271", "NOVA ACME S.A."),
        ("123456780001", None),
    },
]


def make_partner_rows(variants):
    return [partner("1", document=document, name=name) for document, name in variants]


def collect_partner_ids(resolved_df):
    return {row[:4]: row.partner_id for row in resolved_df.collect()}


@pytest.mark.usefixtures("as_on_a_cluster")
def test_groups_spelling_variants_by_partner(spark):
    variants = [variant for group in EQUIVALENT_PARTNER_GROUPS for variant in group] + [
        (None, None)
    ]
    canonical_rows = make_partner_rows([("***123456**", "JOÃO CONCEIÇÃO ARAÚJO")])
    current_df = partners(spark, make_partner_rows(variants) + canonical_rows)
    variants_by_partner = defaultdict(set)
    for row in resolve_identities(
        current_df, table(spark, PARTNER_VERSIONS_SCHEMA, [])
    ).collect():
        variants_by_partner[row.partner_id, row.canonical_name].add(
            (row.documento_socio, row.nome_socio)
        )
    assert set(map(frozenset, variants_by_partner.values())) == set(
        map(frozenset, EQUIVALENT_PARTNER_GROUPS)
    )
    assert "JOÃO CONCEIÇÃO ARAÚJO" in {name for _, name in variants_by_partner}


def test_null_name_resolves_to_only_name_with_same_document(spark):
    rows = make_partner_rows(
        [("***123456**", "MARIA DAS DORES"), ("***123456**", None)]
    )
    resolved_df = resolve_identities(
        partners(spark, rows), table(spark, PARTNER_VERSIONS_SCHEMA, [])
    )
    first, second = resolved_df.select("partner_id", "canonical_name").collect()
    assert first == second and first.canonical_name == "MARIA DAS DORES"


def test_shuffle_is_bounded_when_distinct_partners_share_documents(spark):
    partners_df = spark.range(6_000).selectExpr(
        "string(id) AS cnpj",
        "2 AS tipo_socio",
        "md5(string(id)) AS nome_socio",
        "format_string('***%06d**', id % 100) AS documento_socio",
    )

    def run_resolution():
        resolved_df = resolve_identities(
            partners_df, table(spark, PARTNER_VERSIONS_SCHEMA, [])
        )
        assert len(set(collect_partner_ids(resolved_df).values())) == 6_000

    assert stage_totals(spark, run_resolution, "shuffleWriteRecords") < 8 * 6_000


def test_partner_id_is_stable_across_loads_and_spelling_variants(spark):
    initial_rows = make_partner_rows([("***123456**", "MARIA DAS DORES")])
    later_rows = make_partner_rows(
        [("***123456**", "AARIA DAS DORES"), (None, "MARIA DAS DORES")] * 3
    )
    before_df = resolve_identities(
        partners(spark, initial_rows), table(spark, PARTNER_VERSIONS_SCHEMA, [])
    )
    versions_df = table(
        spark, PARTNER_VERSIONS_SCHEMA, [(*initial_rows[0], "20250101_000000")]
    )
    after_df = resolve_identities(partners(spark, later_rows), versions_df)
    assert [row.partner_id for row in after_df.collect()] == [
        before_df.first().partner_id
    ] * 3


def test_same_name_without_document_is_not_merged_across_companies_or_types(spark):
    memberships = [
        ("1", "***333333**", 2),
        ("2", "***999999**", 3),
        ("3", None, 3),
        ("1", None, 3),
    ]
    rows = [
        partner(key, "49", "JOHN SMITH", document, partner_type)
        for key, document, partner_type in memberships
    ]
    resolved_df = resolve_identities(
        partners(spark, rows), table(spark, PARTNER_VERSIONS_SCHEMA, [])
    )
    assert len(set(collect_partner_ids(resolved_df).values())) == len(memberships)


def test_partner_ids_are_stable_after_name_collisions_and_version_expiry(
    spark, tmp_path
):
    name = "JOAO DA SILVA"
    loads = [
        make_partner_rows([(None, name)]),
        make_partner_rows([("***111111**", name)]),
        make_partner_rows([("***111111**", "JOAO DA SYLVA"), ("***222222**", name)]),
    ]
    assigned_ids = {}
    for load_index, rows in enumerate(loads):
        (folder := tmp_path / str(load_index)).mkdir()
        register = write_register(folder, {"socios": rows})
        ids = collect_partner_ids(
            partner_identity_resolution(spark, register, str(tmp_path / "ids"))
        )
        assert assigned_ids.items() < ids.items()
        assigned_ids = ids
    new_partner_id = assigned_ids.pop(("1", 2, "***222222**", name))
    assert (
        len(assigned_ids) == 3
        and len(set(assigned_ids.values())) == 1
        and new_partner_id not in assigned_ids.values()
    )


def test_every_named_partner_gets_exactly_one_id(spark, register):
    named_partners_sql = f"""SELECT {", ".join(MEMBERSHIP_KEY)}
                 FROM (FROM socios UNION BY NAME FROM socio_versions)
                 WHERE regexp_matches(nome_socio, '[A-Za-z]')"""
    resolved_keys = [
        row[:4] for row in rows_of(partner_identity_resolution(spark, register))
    ]
    assert len(set(resolved_keys)) == len(resolved_keys)
    assert set(resolved_keys) >= set(rows_of(run_sql(register, named_partners_sql)))
