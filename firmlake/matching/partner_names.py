"""Detect likely misspellings by fuzzy matching partner names that share a masked document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators.spelling import find_similar_pairs
from firmlake.schemas import PARTNER_KEY_COLUMNS, PERSON_PARTNER
from firmlake.sources.register import read_table


def find_name_variants(partners: DataFrame) -> DataFrame:
    """Return name pairs with the same document and a case-insensitive edit distance of at most 2."""
    individuals = partners.filter(F.col("tipo_socio") == PERSON_PARTNER).dropna(
        subset=PARTNER_KEY_COLUMNS
    )
    spelling_counts = individuals.groupBy(PARTNER_KEY_COLUMNS).count()
    pairs = find_similar_pairs(
        spelling_counts.selectExpr(
            "documento_socio AS block",
            "struct(nome_socio, count) AS item",
            "upper(nome_socio) AS text",
        )
    )
    return pairs.selectExpr(
        "block AS documento_socio",
        "a.nome_socio AS name_a",
        "b.nome_socio AS name_b",
        "edit_distance",
        "a.count AS rows_a",
        "b.count AS rows_b",
    )


def partner_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely misspellings among current partners, with the row count of each spelling."""
    return find_name_variants(read_table(spark, data_dir, "socios"))
