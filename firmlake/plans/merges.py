"""Partial deliveries: merge a batch into Silver by company, instead of replacing the table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from firmlake.operators.companies import max_company_row, drop_null_keys
from firmlake.operators.skew import salted_join
from firmlake.plans.silver import read_latest_records
from firmlake.schemas import (
    COMPANY_SCHEMA,
    COMPANY_CATEGORY,
    PARTNER_SCHEMA,
    PARTNER_CATEGORY,
    layout,
)
from firmlake.sources.register import read_table
from firmlake.sources.scratch import scratch_path
from firmlake.sources.tables import VersionedTable

MERGED_COMPANY_SCHEMA = layout(COMPANY_SCHEMA, merge_action=StringType())
MERGED_PARTNER_SCHEMA = layout(PARTNER_SCHEMA, origin=StringType())

# Sorts before every real batch id.
INITIAL_BATCH_ID = "00000000_000000"


def upsert_companies(
    table: VersionedTable, incoming: DataFrame, batch_id: str
) -> DataFrame:
    """Upsert company rows by key into a table with ``MERGED_COMPANY_SCHEMA``, in a single commit.

    An incoming row overwrites every column, even with nulls. ``merge_action`` records the outcome
    for each company. A single aggregation deduplicates both inputs and matches them by key.
    """
    existing = table.read().selectExpr(*COMPANY_SCHEMA.names, "false AS is_incoming")
    combined = drop_null_keys(
        existing.unionByName(
            incoming.selectExpr(*COMPANY_SCHEMA.names, "true AS is_incoming")
        )
    )
    is_incoming = F.col("is_incoming")
    row_pairs = combined.groupBy("cnpj").agg(
        max_company_row(~is_incoming).alias("old"),
        max_company_row(is_incoming).alias("new"),
    )
    merged = row_pairs.selectExpr(
        "cnpj",
        "coalesce(new, old) AS kept",
        """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
                WHEN old = new THEN 'unchanged' ELSE 'updated' END AS merge_action""",
    )
    return table.replace(merged.select("cnpj", "kept.*", "merge_action"), batch_id)


def replace_partner_lists(
    table: VersionedTable, incoming: DataFrame, batch_id: str
) -> DataFrame:
    """Replace all partners of each incoming company in a table with ``MERGED_PARTNER_SCHEMA``.

    Partner rows have no primary key, so a company's entire partner list is replaced, which also
    deletes partners who have left. Deletes and inserts are committed atomically.
    """
    valid_incoming = drop_null_keys(incoming).selectExpr(
        *PARTNER_SCHEMA.names, "'delivered' AS origin"
    )
    existing = table.read().select(PARTNER_SCHEMA.names)
    unmatched = salted_join(
        existing, valid_incoming.select("cnpj").distinct(), "cnpj", "left_anti"
    )
    merged = valid_incoming.unionByName(unmatched.withColumn("origin", F.lit("stored")))
    return table.replace(merged, batch_id)


def _get_or_create_table(initial_rows: DataFrame, path: str) -> VersionedTable:
    """Return the table at ``path``, writing ``initial_rows`` as its first version if it is new."""
    table = VersionedTable(initial_rows.sparkSession, path, initial_rows.schema)
    if table.current() is None:
        table.replace(initial_rows, INITIAL_BATCH_ID)
    return table


def company_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the latest company batch into the Silver companies and return the result."""
    bronze = read_table(spark, data_dir, "bronze_lines")
    batch_id, incoming = read_latest_records(bronze, COMPANY_CATEGORY, COMPANY_SCHEMA)
    existing = read_table(spark, data_dir, "empresas").withColumn(
        "merge_action", F.lit("inserted")
    )
    table = _get_or_create_table(existing, root or scratch_path(spark, "companies"))
    return upsert_companies(table, incoming, batch_id)


def partner_merge_by_company(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge the latest partner batch into Silver as a partial delivery and return the result."""
    bronze = read_table(spark, data_dir, "bronze_lines")
    batch_id, incoming = read_latest_records(bronze, PARTNER_CATEGORY, PARTNER_SCHEMA)
    existing = read_table(spark, data_dir, "socios").withColumn(
        "origin", F.lit("stored")
    )
    table = _get_or_create_table(existing, root or scratch_path(spark, "partners"))
    return replace_partner_lists(table, incoming, batch_id)
