"""Readers for a register extract: a directory with one Parquet file or subdirectory per table."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from firmlake import schemas
from firmlake.errors import MissingDataError

TABLES = {
    "landing_files": schemas.LANDING_FILES_SCHEMA,
    "processed_archives": schemas.LEDGER_SCHEMA,
    "bronze_lines": schemas.BRONZE_SCHEMA,
    "empresas": schemas.COMPANY_SCHEMA,
    "socios": schemas.PARTNER_SCHEMA,
    "empresa_versions": schemas.COMPANY_VERSIONS_SCHEMA,
    "socio_versions": schemas.PARTNER_VERSIONS_SCHEMA,
    "company_inspections": schemas.INSPECTIONS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's fixed schema."""
    try:
        return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingDataError(f"{data_dir} has no table {name}") from error
        raise


def read_silver(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the current company and partner tables."""
    return read_table(spark, data_dir, "empresas"), read_table(
        spark, data_dir, "socios"
    )


def read_versions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the historical versions of the company and partner tables."""
    company_versions = read_table(spark, data_dir, "empresa_versions")
    return company_versions, read_table(spark, data_dir, "socio_versions")
