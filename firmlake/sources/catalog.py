"""Register stored tables in the Spark catalog so that they can be queried with SQL."""

from firmlake.errors import SchemaMismatchError
from firmlake.sources.filesystem import Folder
from firmlake.sources.tables import VersionedTable


def publish(table: VersionedTable, table_name: str) -> None:
    """Point the catalog table ``table_name`` at the current version of ``table``.

    No data is copied. The catalog entry references a single version's directory and is updated
    atomically, so a query sees either the old or the new version, never a mix or a missing table.
    """
    spark = table.spark
    location = _string_literal(Folder(spark, table.location()).qualified_path)
    identifier = f"IDENTIFIER({_string_literal(table_name)})"
    if not spark.catalog.tableExists(table_name):
        schema_ddl = table.schema.toDDL()
        spark.sql(
            f"CREATE TABLE {identifier} ({schema_ddl}) USING parquet LOCATION {location}"
        )
    elif _was_published(table, table_name):
        spark.sql(f"ALTER TABLE {identifier} SET LOCATION {location}")
    else:
        raise SchemaMismatchError(
            f"the catalog already has a different table named {table_name}"
        )


def _was_published(table: VersionedTable, table_name: str) -> bool:
    """Return whether the catalog table is external and has the same schema as ``table``.

    A managed table must not be repointed: dropping it later would delete the version's data.
    """
    spark = table.spark
    schema_matches = (
        spark.table(table_name).schema.simpleString() == table.schema.simpleString()
    )
    return schema_matches and spark.catalog.getTable(table_name).tableType == "EXTERNAL"


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
