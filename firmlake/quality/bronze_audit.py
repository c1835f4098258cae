"""Audits for Bronze data quality issues that a Silver load silently ignores."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.text import is_blank
from firmlake.operators.multiset import occurrences
from firmlake.operators.ranking import running_total, with_band_offsets
from firmlake.plans.silver import find_latest_batches
from firmlake.schemas import (
    COMPANY_CATEGORY,
    FILE_IDENTITY_SCHEMA,
    LINEAGE_COLUMNS,
    PARTNER_CATEGORY,
    RECORD_SCHEMAS,
)
from firmlake.sources.delimited import (
    decode,
    decode_with_diagnostics,
    parse_header_names,
    is_record,
    record_lines,
)
from firmlake.sources.register import read_silver, read_table
from firmlake.sources.scratch import materialize, scratch_path
from firmlake.sources.tables import VersionedTable, new_batch_id

_FILE_KEY = ["category", "batch_id", "archive_name"]
_LINES_PER_BAND = 100_000


def damaged_lines(bronze: DataFrame) -> DataFrame:
    """Return the record lines with a wrong field count or an unparseable number."""
    source_columns = [*LINEAGE_COLUMNS, "category", "line"]
    category_dfs = [
        decode_with_diagnostics(
            record_lines(bronze, category), schema, keep=source_columns
        )
        .filter("is_damaged")
        .select(*source_columns, "field_count", "bad_numbers")
        for category, schema in RECORD_SCHEMAS.items()
    ]
    return reduce(DataFrame.unionByName, category_dfs)


def audit_headers(bronze: DataFrame) -> DataFrame:
    """Classify the first line of each file as 'expected', 'reordered', 'blank' or 'data'.

    The load skips that line and maps fields by position, so 'data' means a record is lost and
    'reordered' means values end up in the wrong columns.
    """
    line = F.col("line")
    header_names = parse_header_names(line)
    expected_names = F.coalesce(
        *(
            F.when(F.col("category") == category, F.lit(schema.names))
            for category, schema in RECORD_SCHEMAS.items()
        )
    )
    header_kind = (
        F.when(header_names == expected_names, "expected")
        .when(F.sort_array(header_names) == F.sort_array(expected_names), "reordered")
        .when(is_blank(line), "blank")
        .otherwise("data")
    )
    supported_lines = bronze.filter(F.col("category").isin(*RECORD_SCHEMAS))
    headers = supported_lines.filter("line_no = 1").select(
        *_FILE_KEY, header_kind.alias("header_kind")
    )
    record_counts = supported_lines.groupBy(_FILE_KEY).agg(
        F.count_if(is_record()).alias("record_count")
    )
    return headers.join(record_counts, _FILE_KEY)


def find_duplicate_files(bronze: DataFrame) -> DataFrame:
    """Find files with the same records, in any order, as an earlier file in their category.

    Files are compared by additive per-line fingerprints, so no file has to be collected into a
    single partition. Only files with matching fingerprints are re-read to compare record order.
    """
    records = bronze.filter(is_record())
    content_key = ["category", "record_count", "content"]
    files = records.groupBy(_FILE_KEY).agg(
        F.count("*").alias("record_count"), _fingerprint("line").alias("content")
    )
    originals = files.groupBy(content_key).agg(
        F.min(F.struct("batch_id", "archive_name")).alias("original"),
        F.count("*").alias("files"),
    )
    duplicates = materialize(
        files.join(originals.filter("files > 1"), content_key).drop("content", "files")
    )

    duplicate_records = records.join(duplicates, _FILE_KEY, "left_semi")
    line_hashes = duplicate_records.select(
        *_FILE_KEY, "line_no", F.unhex(F.md5("line")).alias("digest")
    )
    sequence_hashes = (
        with_band_offsets(
            line_hashes, _FILE_KEY, F.expr(f"line_no DIV {_LINES_PER_BAND}")
        )
        .withColumn("record_no", running_total(["line_no"]))
        .groupBy(_FILE_KEY)
        .agg(_fingerprint("record_no", "digest").alias("sequence"))
    )
    original_sequence_hashes = sequence_hashes.selectExpr(
        "category",
        "struct(batch_id, archive_name) AS original",
        "sequence AS original_sequence",
    )
    return (
        duplicates.filter("original != struct(batch_id, archive_name)")
        .join(sequence_hashes, _FILE_KEY)
        .join(original_sequence_hashes, ["category", "original"])
        .selectExpr(
            *_FILE_KEY,
            "original.batch_id AS original_batch_id",
            "original.archive_name AS original_archive",
            "record_count",
            "sequence = original_sequence AS same_order",
        )
    )


def _fingerprint(*columns: str) -> Column:
    """Aggregate a multiset of rows into a 128-bit fingerprint: sums of two independent hashes."""
    hashes = [
        F.xxhash64(F.lit(seed), *columns).cast("decimal(20, 0)") for seed in (1, 2)
    ]
    return F.array(*(F.sum(row_hash) for row_hash in hashes))


def reconcile(
    bronze: DataFrame, companies: DataFrame, partners: DataFrame
) -> DataFrame:
    """Compare each Silver table row by row with the parsed records of its latest Bronze batch."""
    silver = {COMPANY_CATEGORY: companies, PARTNER_CATEGORY: partners}
    batches = find_latest_batches(bronze, list(silver))
    lines = {
        category: record_lines(bronze, category, batches.get(category))
        for category in silver
    }
    category_dfs = [
        occurrences(decode(lines[category], RECORD_SCHEMAS[category]), silver_df)
        .selectExpr(
            "coalesce(sum(left_rows), 0) AS bronze_records",
            "coalesce(sum(right_rows), 0) AS silver_rows",
            "coalesce(sum(least(left_rows, right_rows)), 0) AS matched_rows",
        )
        .select(
            F.lit(category).alias("category"),
            F.lit(batches.get(category)).cast("string").alias("batch_id"),
            "*",
        )
        for category, silver_df in silver.items()
    ]
    return (
        reduce(DataFrame.unionByName, category_dfs)
        .filter("batch_id IS NOT NULL")
        .selectExpr(
            "*",
            "bronze_records - matched_rows AS only_in_bronze",
            "silver_rows - matched_rows AS only_in_silver",
            "bronze_records = matched_rows AND silver_rows = matched_rows AS in_step",
        )
    )


def audit_ledger(ledger: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Count the ledger ``entries`` and distinct ``batches`` for each ingested archive.

    More than one batch means the archive was re-ingested. ``file_state`` is 'present', 'changed' or
    'gone'; Bronze can be rebuilt from the landing directory only for 'present' files.
    """
    ingested = ledger.groupBy(FILE_IDENTITY_SCHEMA.names).agg(
        F.count("*").alias("entries"),
        F.count_distinct("batch_id").alias("batches"),
        F.max("batch_id").alias("last_batch_id"),
    )
    listing = landing_files.selectExpr(
        "file_path", "struct(file_size, modified_at) AS listed"
    )
    return ingested.join(listing, "file_path", "left").selectExpr(
        *ingested.columns,
        """CASE WHEN listed IS NULL THEN 'gone'
                WHEN listed = struct(file_size, modified_at) THEN 'present'
                ELSE 'changed' END AS file_state""",
    )


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which archives were ingested more than once, and which have changed or are missing."""
    ledger = read_table(spark, data_dir, "processed_archives")
    return audit_ledger(ledger, read_table(spark, data_dir, "landing_files"))


def permissive_decode(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the malformed lines from all batches to a separate table and return it."""
    malformed = damaged_lines(read_table(spark, data_dir, "bronze_lines"))
    table = VersionedTable(
        spark, root or scratch_path(spark, "damaged-lines"), malformed.schema
    )
    return table.replace(malformed, new_batch_id())


def bronze_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header classification and record count of each ingested file."""
    return audit_headers(read_table(spark, data_dir, "bronze_lines"))


def bronze_repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingested files that duplicate an earlier file, regardless of name or batch."""
    return find_duplicate_files(read_table(spark, data_dir, "bronze_lines"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether Silver is in sync with Bronze and how many rows differ."""
    return reconcile(
        read_table(spark, data_dir, "bronze_lines"), *read_silver(spark, data_dir)
    )
