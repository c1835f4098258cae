"""Table definitions for a data lake stored under a single root directory."""

from pyspark.sql import DataFrame, SparkSession

from firmlake import schemas
from firmlake.sources.catalog import publish
from firmlake.sources.scratch import scratch_path
from firmlake.sources.tables import PartitionedTable, VersionedTable

SILVER_NAMES = {schemas.COMPANY_CATEGORY: "empresa", schemas.PARTNER_CATEGORY: "socio"}


class Lake:
    """A lake's Bronze, ledger, quarantine, Silver and Gold tables.

    ``root`` may be on any file system that Spark can write to; it defaults to a new, empty location
    in the cluster's shared scratch directory. Silver and Gold are published to the catalog database
    ``database``, which defaults to the session's current database.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        root = root or scratch_path(spark, "lake")
        self.spark = spark
        self.root = root
        self.database = database or spark.catalog.currentDatabase()
        self.bronze = PartitionedTable(
            spark,
            f"{root}/bronze/lines",
            schemas.BRONZE_SCHEMA,
            ["category", "batch_id"],
        )
        self.ledger = PartitionedTable(
            spark, f"{root}/bronze/ledger", schemas.LEDGER_SCHEMA, ["batch_id"]
        )
        self.quarantine = PartitionedTable(
            spark, f"{root}/bronze/quarantine", schemas.QUARANTINE_SCHEMA, ["batch_id"]
        )
        self.companies = VersionedTable(
            spark, f"{root}/silver/empresa", schemas.COMPANY_SCHEMA
        )
        self.partners = VersionedTable(
            spark, f"{root}/silver/socio", schemas.PARTNER_SCHEMA
        )
        self.gold = VersionedTable(
            spark, f"{root}/gold/gold_empresas", schemas.GOLD_SCHEMA
        )

    @property
    def silver(self) -> dict[str, VersionedTable]:
        """The Silver tables, keyed by category."""
        return {
            schemas.COMPANY_CATEGORY: self.companies,
            schemas.PARTNER_CATEGORY: self.partners,
        }

    @property
    def served(self) -> dict[str, VersionedTable]:
        """The serving tables, keyed by their names in the catalog."""
        return {
            "empresa": self.companies,
            "socio": self.partners,
            "gold_empresas": self.gold,
        }

    def catalog_name(self, table_name: str) -> str:
        return f"{self.database}.{table_name}"

    def publish(self, *table_names: str) -> None:
        """Publish the current version of the given tables (all three by default)."""
        for name in table_names or self.served:
            publish(self.served[name], self.catalog_name(name))

    def stored_counts(self) -> DataFrame:
        """Return the ``row_count`` of the stored Bronze, ledger, Silver and Gold tables."""
        tables = {"bronze": self.bronze, "ledger": self.ledger, **self.served}
        count_queries = [
            f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {{{name}}}"
            for name in tables
        ]
        table_dfs = {name: table.read() for name, table in tables.items()}
        return self.spark.sql(" UNION ALL ".join(count_queries), **table_dfs)

    def served_counts(self) -> DataFrame:
        """Count rows, distinct keys and null keys in each table published to the catalog."""
        count_queries = [f"""SELECT '{name}' AS table_name, count(*) AS row_count,
                       count(DISTINCT cnpj) AS distinct_keys, count_if(cnpj IS NULL) AS null_keys
                FROM IDENTIFIER(:{name})""" for name in self.served]
        qualified_names = {name: self.catalog_name(name) for name in self.served}
        return self.spark.sql(" UNION ALL ".join(count_queries), args=qualified_names)
