"""Import historical snapshots into a versioned table and read its current or earlier versions."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.sources.literals import create_empty_df
from firmlake.sources.register import read_table
from firmlake.sources.scratch import scratch_path
from firmlake.sources.tables import VersionedTable


def import_versions(
    snapshots: DataFrame, path: str, *, hold_newest: bool = False
) -> VersionedTable:
    """Write one version of the table at ``path`` per ``batch_id`` in ``snapshots``, oldest first.

    With ``hold_newest``, the latest version is staged but not committed, as when a load is awaiting
    validation; readers then see the previous version.
    """
    table = VersionedTable(snapshots.sparkSession, path, snapshots.schema)
    staged_versions = table.stage_each(snapshots)
    for version in staged_versions[:-1] if hold_newest else staged_versions:
        table.commit(version)
    return table


def snapshot_scan(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Import all company snapshots and return only the rows of the latest version."""
    snapshots = read_table(spark, data_dir, "empresa_versions")
    return import_versions(
        snapshots, root or scratch_path(spark, "companies")
    ).read_or_empty()


def snapshot_overwrite(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the company rows visible to readers when the last overwrite was never committed."""
    snapshots = read_table(spark, data_dir, "empresa_versions")
    table = import_versions(
        snapshots, root or scratch_path(spark, "companies"), hold_newest=True
    )
    return table.read_or_empty()


def snapshot_scan_as_of(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: str = "20241001_000000",
) -> DataFrame:
    """Roll the partner table back to ``as_of`` and return it; empty if it did not exist yet."""
    snapshots = read_table(spark, data_dir, "socio_versions")
    table = import_versions(snapshots, root or scratch_path(spark, "partners"))
    version = table.as_of(as_of)
    if version is None:
        return create_empty_df(spark, table.schema)
    table.commit(version)
    return table.read()
