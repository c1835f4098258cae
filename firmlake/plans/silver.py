"""The Silver jobs: parse the latest Bronze batch of a category and replace its table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmlake.errors import MissingDataError
from firmlake.functions.text import is_blank, strip_byte_order_mark
from firmlake.plans.lake import Lake
from firmlake.schemas import (
    COMPANY_SCHEMA,
    COMPANY_CATEGORY,
    COMPANY_EXACT_CAPITAL_SCHEMA,
    LINEAGE_COLUMNS,
    PARTNER_SCHEMA,
    PARTNER_CATEGORY,
)
from firmlake.sources.archives import DETECT_ENCODING, unpack_archives
from firmlake.sources.delimited import decode, decode_by_header, is_record, record_lines
from firmlake.sources.landing import filter_delivery_archives
from firmlake.sources.register import read_table


def find_latest_batches(bronze: DataFrame, categories: Sequence[str]) -> dict[str, str]:
    """Return each category's latest batch id by ``ingested_at``, breaking ties by highest id.

    Categories with no batches are omitted. A batch includes all its archives, so a multi-part
    delivery is loaded in full.
    """
    if not categories:
        return {}
    latest_batches = (
        bronze.filter(F.col("category").isin(*categories))
        .groupBy("category", "batch_id")
        .agg(F.max("ingested_at").alias("ingested_at"))
        .groupBy("category")
        .agg(F.max_by("batch_id", F.struct("ingested_at", "batch_id")))
    )
    return dict(latest_batches.collect())


def require_latest_batches(
    bronze: DataFrame, categories: Sequence[str]
) -> dict[str, str]:
    """Like :func:`find_latest_batches`, but raise if a category has no batch."""
    latest_batches = find_latest_batches(bronze, categories)
    if missing := [
        category for category in categories if category not in latest_batches
    ]:
        raise MissingDataError(f"Bronze has no batch of {' or '.join(missing)}")
    return latest_batches


def catalogue_batches(bronze: DataFrame) -> DataFrame:
    """Count files, lines and records per Bronze batch; ``is_latest`` marks the one Silver loads."""
    file_stats = bronze.groupBy("category", "batch_id", "archive_name").agg(
        F.count("*").alias("lines"),
        F.count_if(is_record()).alias("records"),
        F.max("ingested_at").alias("ingested_at"),
    )
    batch_stats = file_stats.groupBy("category", "batch_id").agg(
        F.count("*").alias("file_count"),
        F.sum("lines").alias("line_count"),
        F.sum("records").alias("record_count"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    recency_window = Window.partitionBy("category").orderBy(
        F.desc("last_ingested_at"), F.desc("batch_id")
    )
    return batch_stats.withColumn("is_latest", F.row_number().over(recency_window) == 1)


def read_latest_records(
    bronze: DataFrame, category: str, schema: StructType
) -> tuple[str, DataFrame]:
    """Return the id and typed records of the category's latest batch."""
    batch_id = require_latest_batches(bronze, [category])[category]
    return batch_id, decode(record_lines(bronze, category, batch_id), schema)


def load_latest_batch(lake: Lake, bronze: DataFrame, category: str) -> DataFrame:
    """Replace a category's Silver table with its latest batch and return the stored rows."""
    table = lake.silver[category]
    batch_id, records = read_latest_records(bronze, category, table.schema)
    return table.replace(records, batch_id)


def read_mixed_encoding_records(archives: DataFrame, schema: StructType) -> DataFrame:
    """Read typed records directly from archives, detecting each file's encoding and header.

    Each member is read as UTF-8 if it is entirely valid UTF-8, and as ISO-8859-1 otherwise. Its
    first line is dropped only if it starts with the name of the first column.
    """
    line = F.col("line")
    is_first_line = F.col("line_no") == 1
    is_header = is_first_line & line.rlike(rf'(?i)\A("?){schema.names[0]}\1(;|\z)')
    lines = (
        unpack_archives(archives)
        .lines(DETECT_ENCODING)
        .withColumn(
            "line", F.when(is_first_line, strip_byte_order_mark(line)).otherwise(line)
        )
        .filter(~is_header & ~is_blank(line))
    )
    return decode(lines, schema, keep=["file_path", "line_no", "source_encoding"])


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics for each Bronze batch, flagging the latest per category."""
    return catalogue_batches(read_table(spark, data_dir, "bronze_lines"))


def silver_company_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the latest company batch and publish it as ``empresa``."""
    lake = Lake(spark, root)
    companies = load_latest_batch(
        lake, read_table(spark, data_dir, "bronze_lines"), COMPANY_CATEGORY
    )
    lake.publish("empresa")
    return companies


def silver_partner_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the latest partner batch and publish it as ``socio``."""
    lake = Lake(spark, root)
    partners = load_latest_batch(
        lake, read_table(spark, data_dir, "bronze_lines"), PARTNER_CATEGORY
    )
    lake.publish("socio")
    return partners


def company_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed company records from all batches, with lineage columns."""
    lines = record_lines(read_table(spark, data_dir, "bronze_lines"), COMPANY_CATEGORY)
    return decode(lines, COMPANY_SCHEMA, keep=LINEAGE_COLUMNS)


def partner_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed partner records from all batches, with lineage columns."""
    lines = record_lines(read_table(spark, data_dir, "bronze_lines"), PARTNER_CATEGORY)
    return decode(lines, PARTNER_SCHEMA, keep=LINEAGE_COLUMNS)


def company_scan_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse company records, mapping columns by header; headerless files keep their first row."""
    bronze = read_table(spark, data_dir, "bronze_lines")
    return decode_by_header(
        bronze.filter(F.col("category") == COMPANY_CATEGORY), COMPANY_SCHEMA
    )


def partner_scan_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse partner records, mapping columns by header; headerless files keep their first row."""
    bronze = read_table(spark, data_dir, "bronze_lines")
    return decode_by_header(
        bronze.filter(F.col("category") == PARTNER_CATEGORY), PARTNER_SCHEMA
    )


def company_scan_decimal_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse company records with share capital as a decimal. Casting to a 32-bit float loses cents
    and cannot parse '1.000,50'."""
    lines = record_lines(read_table(spark, data_dir, "bronze_lines"), COMPANY_CATEGORY)
    return decode(lines, COMPANY_EXACT_CAPITAL_SCHEMA, keep=LINEAGE_COLUMNS)


def partner_scan_mixed_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all partner archives, preserving accents and the first row of headerless files."""
    archives = filter_delivery_archives(read_table(spark, data_dir, "landing_files"))
    return read_mixed_encoding_records(
        archives.filter(F.col("category") == PARTNER_CATEGORY), PARTNER_SCHEMA
    )
