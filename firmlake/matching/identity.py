"""Entity resolution: assign each partner a stable ID across companies and loads.

Neither a masked document nor a name identifies a partner on its own; unrelated people can share the
six visible digits. Each *membership* (a partner as recorded in one company) is normalized to a
*variant* (the ``form`` column): the name without case, accents, punctuation or extra spaces, plus a
*blocking key* (the ``anchor`` column). The blocking key is the document's digits or, if there is no
usable document, the company and partner type. A corporate partner's variant is its company ID,
regardless of name. Two variants are matched when:

* they share a blocking key and their names are within an edit distance of two;
* they share a blocking key and one name is an incorrectly decoded version of the other;
* one has no document, and its company lists that name and type under exactly one document;
* one has no name, and its document belongs to exactly one partner.

A partner is a connected component of variants. Assigned IDs are persisted between runs, so they
remain stable even when the source data changes or old versions are purged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from firmlake.functions.identifiers import extract_company_id
from firmlake.functions.text import (
    REPLACEMENT_CHARACTER,
    normalize_name,
    with_unaccented_column,
)
from firmlake.operators.components import connected_components
from firmlake.operators.skew import salted_join
from firmlake.operators.spelling import find_similar_pairs
from firmlake.operators.timeline import Timeline
from firmlake.schemas import layout
from firmlake.sources.literals import create_empty_df
from firmlake.sources.register import read_table
from firmlake.sources.scratch import materialize, scratch_path, scratch_scope
from firmlake.sources.tables import VersionedTable, new_batch_id

IDENTITY_SCHEMA = layout(
    cnpj=StringType(),
    tipo_socio=IntegerType(),
    documento_socio=StringType(),
    nome_socio=StringType(),
    partner_id=StringType(),
    canonical_name=StringType(),
    partner_rows=LongType(),
)
MEMBERSHIP_KEY = IDENTITY_SCHEMA.names[:4]

# Visible digits of the placeholder document that the register assigns to all foreign partners.
_PLACEHOLDER_DIGITS = "999999"
# Minimum name length per allowed edit, to avoid false matches between short names.
_CHARACTERS_PER_EDIT = 6

_ZSTD_WRITE_OPTIONS = {"compression": "zstd"}
_COMPANY_BLOCK_PREFIX = "concat('within:', coalesce(string(tipo_socio), ''), ':')"


def resolve_identities(
    partners: DataFrame, versions: DataFrame, previous: DataFrame | None = None
) -> DataFrame:
    """Resolve every current or historical membership that has a name or document to a partner.

    ``previous`` is the output of the previous run. All its memberships are retained with their
    ``partner_id``. A new membership inherits the ID of the existing partner it matches, or gets a
    new one. ``canonical_name`` is the partner's most frequent spelling, and ``partner_rows`` is the
    membership's row count in the input tables.
    """
    previous = (
        create_empty_df(partners.sparkSession, IDENTITY_SCHEMA)
        if previous is None
        else previous
    )
    memberships = _materialize_with_variants(
        _with_matching_keys(_aggregate_memberships(partners, versions, previous))
    )
    variants = _materialize_distinct_variants(memberships)
    edges = (
        _match_misspellings(variants)
        .union(_match_garbled_names(memberships))
        .union(_match_missing_documents(memberships))
    )
    components = materialize(
        connected_components(edges).selectExpr("node AS form", "component")
    )
    missing_name_matches = _match_missing_names(variants, components).selectExpr(
        "explode(array(src, dst))", "dst"
    )
    components = materialize(components.union(missing_name_matches).distinct())

    # Most variants are new, unmatched and have a single spelling. Their ID and canonical name can
    # be derived from the membership row, so only the rest need to be aggregated by partner.
    needs_resolution = (
        "component IS NOT NULL OR known_id IS NOT NULL OR NOT has_one_spelling"
    )
    partner_ids = _ids(
        materialize(_with_partner_group(variants, components).filter(needs_resolution))
    )
    projected = memberships.selectExpr(
        *MEMBERSHIP_KEY, "partner_rows", "form", "name_key IS NOT NULL AS has_name"
    )
    with_ids = materialize(
        salted_join(projected, partner_ids, "form", "left"), **_ZSTD_WRITE_OPTIONS
    )
    singletons = with_ids.filter("partner_id IS NULL").selectExpr(
        *MEMBERSHIP_KEY,
        _partner_id_expr("form"),
        "IF(has_name, nome_socio, NULL)",
        "partner_rows",
    )
    return _with_canonical_names(with_ids.filter("partner_id IS NOT NULL")).union(
        singletons
    )


def _with_canonical_names(resolved: DataFrame) -> DataFrame:
    spellings = resolved.filter("has_name").groupBy("partner_id", "nome_socio")
    canonical_names = (
        spellings.agg(F.sum("partner_rows").alias("seen"))
        .groupBy("partner_id")
        .agg(F.expr("min(struct(-seen, nome_socio)).nome_socio AS canonical_name"))
    )
    return salted_join(resolved, canonical_names, "partner_id", "left").select(
        IDENTITY_SCHEMA.names
    )


def _aggregate_memberships(
    partners: DataFrame, versions: DataFrame, previous: DataFrame
) -> DataFrame:
    timeline = Timeline.of(versions)
    historical = versions.select(*MEMBERSHIP_KEY, timeline.position().alias("load"))
    current = partners.select(*MEMBERSHIP_KEY, F.lit(len(timeline)).alias("load"))
    existing_ids = previous.select(
        *MEMBERSHIP_KEY, "partner_id", F.lit(-1).alias("load")
    )
    all_records = historical.union(current).unionByName(
        existing_ids, allowMissingColumns=True
    )
    return all_records.groupBy(MEMBERSHIP_KEY).agg(
        F.expr("count_if(load >= 0) AS partner_rows"),
        F.min("load").alias("first_seen"),
        F.min("partner_id").alias("known_id"),
    )


def _document_key(digits: Column) -> Column:
    """Return 'company:<id>', 'person:<visible digits>', or null if the document is unusable."""
    is_person = (F.length(digits) == 6) & (digits != _PLACEHOLDER_DIGITS)
    return F.when(is_person, F.concat(F.lit("person:"), digits)).when(
        F.length(digits).between(12, 14),
        F.concat(F.lit("company:"), extract_company_id(digits)),
    )


def _normalize_name(name: Column) -> Column:
    return F.nullif(normalize_name(F.regexp_replace(name, r"\p{Punct}", "")), F.lit(""))


def _with_matching_keys(memberships: DataFrame) -> DataFrame:
    """Add ``name_key``, ``has_document`` and ``anchor`` (null with neither document nor company)."""
    digits = F.regexp_replace("documento_socio", "[^0-9]+", "")
    unaccented = with_unaccented_column(
        memberships.withColumn("digits", digits), "nome_socio", "name_key"
    )
    keyed = unaccented.withColumns(
        {
            "document_key": _document_key(F.col("digits")),
            "name_key": _normalize_name(F.col("name_key")),
        }
    )
    return (
        keyed.withColumn("has_document", F.col("document_key").isNotNull())
        .filter(F.col("has_document") | F.col("nome_socio").rlike(r"[\p{L}\p{N}]"))
        .withColumn(
            "anchor", F.expr(f"coalesce(document_key, {_COMPANY_BLOCK_PREFIX} || cnpj)")
        )
        .drop("digits", "document_key")
    )


def _materialize_with_variants(memberships: DataFrame) -> DataFrame:
    """Materialize memberships without storing names twice, and derive ``form`` on read."""
    compact_name_key = F.expr("IF(name_key = nome_socio, '', name_key)")
    stored = materialize(
        memberships.withColumn("name_key", compact_name_key), **_ZSTD_WRITE_OPTIONS
    )
    variant_expr = f"""IF(startswith(anchor, 'company:'), anchor,
                  concat(coalesce(anchor, {_COMPANY_BLOCK_PREFIX}), '|', coalesce(name_key, '')))"""
    keyed = stored.withColumn(
        "name_key", F.expr("IF(name_key = '', nome_socio, name_key)")
    )
    return keyed.withColumn("form", F.expr(variant_expr))


def _materialize_distinct_variants(memberships: DataFrame) -> DataFrame:
    """Materialize one row per ``form`` and parse ``name_key`` from it (null for companies)."""
    variants = memberships.groupBy("form").agg(
        F.max(F.length("anchor")).alias("anchor"),
        F.bool_or("has_document").alias("has_document"),
        F.min("first_seen").alias("first_seen"),
        F.min("known_id").alias("known_id"),
        F.expr(
            """count(*) = 1 OR count(*) = count(nome_socio) AND min(nome_socio) = max(nome_socio)
               AS has_one_spelling"""
        ),
    )
    name_key = (
        "IF(contains(form, '|'), nullif(substring_index(form, '|', -1), ''), NULL)"
    )
    return materialize(variants, **_ZSTD_WRITE_OPTIONS).withColumns(
        {"anchor": F.expr("left(form, anchor)"), "name_key": F.expr(name_key)}
    )


def _match_misspellings(variants: DataFrame) -> DataFrame:
    items = variants.dropna(subset=["anchor", "name_key"]).selectExpr(
        "anchor AS block", "name_key AS item", "name_key AS text"
    )
    return (
        find_similar_pairs(items)
        .filter(
            f"edit_distance * {_CHARACTERS_PER_EDIT} <= least(length(a), length(b))"
        )
        .selectExpr("block || '|' || a AS src", "block || '|' || b AS dst")
    )


def _match_garbled_names(memberships: DataFrame) -> DataFrame:
    """Match incorrectly decoded names to names with accented letters at the corrupted positions."""
    accent_pattern = r"\P{M}\p{M}+|\P{ASCII}"
    garbled_key = F.regexp_replace(
        _normalize_name(F.col("nome_socio")), accent_pattern, REPLACEMENT_CHARACTER
    )
    non_ascii = memberships.filter(
        "anchor IS NOT NULL AND octet_length(nome_socio) > length(nome_socio)"
    )
    non_ascii = non_ascii.select(
        "anchor", garbled_key.alias("misread"), "form", "name_key"
    )
    garbled = non_ascii.filter(F.col("name_key").contains(REPLACEMENT_CHARACTER))
    representatives = garbled.groupBy("anchor", "misread").agg(
        F.min("form").alias("src")
    )
    return (
        non_ascii.distinct()
        .join(representatives, ["anchor", "misread"])
        .selectExpr("src", "form AS dst")
    )


def _match_missing_documents(memberships: DataFrame) -> DataFrame:
    named = memberships.dropna(subset=["cnpj", "name_key"])
    return _link_unique_matches(
        named, ["cnpj", "tipo_socio", "name_key"], "NOT has_document", "form"
    )


def _match_missing_names(variants: DataFrame, components: DataFrame) -> DataFrame:
    individuals = variants.filter("startswith(form, 'person:')").select(
        "anchor", "form", "name_key"
    )
    missing_name_keys = individuals.filter("name_key IS NULL").select("anchor")
    candidates = _with_partner_group(
        salted_join(individuals, materialize(missing_name_keys), "anchor"), components
    )
    return _link_unique_matches(
        candidates, ["anchor"], "name_key IS NULL", "partner"
    ).filter("src != dst")


def _link_unique_matches(
    df: DataFrame, shared: list[str], is_incomplete: str, node: str
) -> DataFrame:
    """Group by ``shared`` and link the incomplete ``node`` to the complete one, if it is unique."""
    return (
        df.groupBy(shared)
        .agg(
            F.expr(f"min(IF({is_incomplete}, {node}, NULL)) AS src"),
            F.expr(f"min(IF({is_incomplete}, NULL, {node})) AS dst"),
            F.expr(f"max(IF({is_incomplete}, NULL, {node})) AS other"),
        )
        .filter("src IS NOT NULL AND dst = other")
        .select("src", "dst")
    )


def _with_partner_group(variants: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``partner``: the variant's connected component, or the variant itself if unmatched."""
    return variants.join(components, "form", "left").withColumn(
        "partner", F.coalesce("component", "form")
    )


def _ids(variants: DataFrame) -> DataFrame:
    """Assign ``partner_id`` to each variant. New IDs hash the earliest variant with a document."""
    priority = "struct(known_id IS NULL, NOT has_document, first_seen, form, known_id)"
    representatives = variants.groupBy("partner").agg(
        F.expr(f"min({priority}) AS senior")
    )
    return salted_join(variants, representatives, "partner").selectExpr(
        "form",
        f"coalesce(known_id, senior.known_id, {_partner_id_expr('senior.form')}) AS partner_id",
    )


def _partner_id_expr(variant_col: str) -> str:
    return f"left(sha2({variant_col}, 256), 32)"


def partner_identity_resolution(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Resolve each membership to a partner ID that is stable across runs with the same ``root``."""
    table = VersionedTable(
        spark, root or scratch_path(spark, "identities"), IDENTITY_SCHEMA
    )
    partners = read_table(spark, data_dir, "socios")
    versions = read_table(spark, data_dir, "socio_versions")
    with scratch_scope(spark):
        resolved = resolve_identities(partners, versions, table.read_or_empty())
        return table.replace(resolved, new_batch_id())
