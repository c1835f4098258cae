"""List the landing folder and identify delivery archives that are pending ingestion.

Jobs take the files as a DataFrame of ``file_path``, ``file_size`` and ``modified_at``, plus either
``folder_uri`` (a task streams the file from storage) or ``file_bytes`` (the contents are stored
inline in the table).
"""

import os
import re

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.errors import MissingDataError
from firmlake.schemas import COMPANY_CATEGORY, FILE_IDENTITY_SCHEMA, PARTNER_CATEGORY


def to_arrow_uri(folder: str) -> str:
    """Convert a Spark path to the format that Arrow file systems expect."""
    if folder.startswith("file:") or "://" not in folder:
        return os.path.abspath(re.sub(r"\Afile:(//)?", "", folder))
    return re.sub(r"\As3[an]://", "s3://", folder)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the top-level files in ``folder`` without opening them. All executors need access to it.

    Spark's ``binaryFile`` source would skip empty files and names that start with '_' or '.', but
    an upload truncated to zero bytes must be reported like any other corrupt archive.
    """
    uri = to_arrow_uri(folder)
    filesystem, root = fs.FileSystem.from_uri(uri)
    try:
        entries = filesystem.get_file_info(fs.FileSelector(root))
    except FileNotFoundError as error:
        raise MissingDataError(f"there is no landing folder {folder}") from error
    files = [entry for entry in entries if entry.is_file]
    columns = [
        pa.array([file.base_name for file in files], pa.string()),
        pa.array([file.size for file in files], pa.int64()),
        pa.array([file.mtime_ns // 1000 for file in files], pa.timestamp("us", "UTC")),
    ]
    listing = spark.createDataFrame(
        pa.table(columns, FILE_IDENTITY_SCHEMA.names), FILE_IDENTITY_SCHEMA
    )
    return listing.withColumn("folder_uri", F.lit(uri))


def filter_delivery_archives(files: DataFrame) -> DataFrame:
    """Filter to top-level ZIP files whose name contains a category, and add ``category``.

    Matching is case-insensitive. A name that contains both categories is a partner archive.
    """
    path = F.col("file_path")
    category = F.when(path.rlike(f"(?i){PARTNER_CATEGORY}"), PARTNER_CATEGORY).when(
        path.rlike(f"(?i){COMPANY_CATEGORY}"), COMPANY_CATEGORY
    )
    zip_files = files.filter(path.rlike(r"(?i)\A[^/]*\.zip\z"))
    return zip_files.withColumn("category", category).filter("category IS NOT NULL")


def find_pending_archives(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return delivery archives with no ledger entry for their path, size and modification time."""
    return filter_delivery_archives(files).join(
        ledger, FILE_IDENTITY_SCHEMA.names, "left_anti"
    )


def get_ledger_states(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify each delivery archive as 'processed', 'changed' since ingestion, or 'new'."""
    archives = filter_delivery_archives(files).select(
        "file_path", "category", "file_size", "modified_at"
    )
    entries = ledger.selectExpr(
        "file_path", "struct(file_size, modified_at) AS entry"
    ).distinct()
    matches_ledger = F.bool_or(F.col("entry") == F.struct("file_size", "modified_at"))
    state = (
        F.when(matches_ledger, "processed")
        .when(~matches_ledger, "changed")
        .otherwise("new")
    )
    return (
        archives.join(entries, "file_path", "left")
        .groupBy(archives.columns)
        .agg(state.alias("ledger_state"))
    )


def find_latest_text_file(files: DataFrame, category: str) -> str:
    """Return the path of the last modified ``<category>_*.csv``, breaking ties by greatest name."""
    path = F.col("file_path")
    csv_files = files.filter(path.startswith(f"{category}_") & path.endswith(".csv"))
    (latest_path,) = csv_files.select(
        F.max_by(path, F.struct("modified_at", path))
    ).first()
    if latest_path is None:
        raise MissingDataError(f"there is no file {category}_*.csv")
    return latest_path
