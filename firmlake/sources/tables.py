"""Parquet tables with full or partial overwrites that are safe to retry.

Each table has a fixed schema and expects one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from firmlake.errors import MissingDataError, SchemaMismatchError
from firmlake.schemas import layout
from firmlake.sources.filesystem import Folder
from firmlake.sources.literals import create_empty_df
from firmlake.sources.scratch import materialize


def new_batch_id(run_time: datetime | None = None) -> str:
    """Format a run's UTC time (default: now) as a batch id that sorts chronologically."""
    return f"{run_time or datetime.now(UTC):%Y%m%d_%H%M%S}"


def checked_batch_id(batch_id: str) -> str:
    """Validate that ``batch_id`` is safe to use in a path, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9_-]+", batch_id):
        raise ValueError(
            f"a batch id may hold letters, digits, '_' and '-', not {batch_id!r}"
        )
    return batch_id


def _conform(df: DataFrame, schema: StructType) -> DataFrame:
    expected_dtypes = sorted(
        (field.name, field.dataType.simpleString()) for field in schema
    )
    if sorted(df.dtypes) != expected_dtypes:
        raise SchemaMismatchError(
            f"expected {schema.simpleString()}, got {df.schema.simpleString()}"
        )
    return df.selectExpr(*schema.names)


@dataclass(frozen=True)
class Version:
    """A full table snapshot, identified by its batch and the write that produced it."""

    batch_id: str
    write_id: str


class VersionedTable:
    """A table that is overwritten in full and retains its previous versions.

    Each write goes to a new directory and becomes current once an empty, numbered marker file in
    ``commits/`` references it. Uncommitted writes are invisible to readers, and nothing is deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self._commits = Folder(spark, f"{path}/commits")

    def history(self) -> list[Version]:
        """Return the committed versions, oldest commit first."""
        return [Version(*marker.split(".")[1:]) for marker in self._markers()]

    def current(self) -> Version | None:
        """Return the most recently committed version, if any."""
        history = self.history()
        return history[-1] if history else None

    def as_of(self, batch_id: str) -> Version | None:
        """Return the version with the greatest batch id at or before ``batch_id``, if any."""
        candidates = [
            version for version in self.history() if version.batch_id <= batch_id
        ]
        return max(
            reversed(candidates), key=lambda version: version.batch_id, default=None
        )

    def location(self, version: Version | None = None) -> str:
        """Return the Parquet directory of a version (default: current)."""
        version = version or self.current()
        if version is None:
            raise MissingDataError(f"{self.path} has no committed version")
        return f"{self.path}/data/{version.write_id}/version={version.batch_id}"

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version (default: current). Raises if none is given and nothing is committed."""
        return self.spark.read.schema(self.schema).parquet(self.location(version))

    def read_or_empty(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if nothing is committed."""
        version = self.current()
        return (
            self.read(version) if version else create_empty_df(self.spark, self.schema)
        )

    def stage(self, df: DataFrame, batch_id: str) -> Version:
        """Write a new version without committing it."""
        version = Version(checked_batch_id(batch_id), uuid.uuid4().hex)
        writer = _conform(df, self.schema).write.partitionBy(self.partition_by)
        writer.parquet(self.location(version))
        return version

    def stage_each(self, df: DataFrame) -> list[Version]:
        """Stage one version per ``batch_id`` in a single pass and return them oldest first."""
        write_id = uuid.uuid4().hex
        folder = Folder(self.spark, f"{self.path}/data/{write_id}")
        versioned_df = _conform(df, self.schema).withColumn(
            "version", F.col("batch_id")
        )
        versioned_df.write.partitionBy("version", *self.partition_by).parquet(
            folder.path
        )
        return [
            Version(checked_batch_id(batch_id), write_id)
            for batch_id in _list_partition_values(folder, "version")
        ]

    def commit(self, version: Version) -> None:
        """Make a staged version current. Recommitting an earlier version rolls the table back."""
        markers = self._markers()
        commit_number = int(markers[-1].split(".")[0]) + 1 if markers else 0
        self._commits.create_marker(
            f"{commit_number:010d}.{version.batch_id}.{version.write_id}"
        )

    def replace(self, df: DataFrame, batch_id: str) -> DataFrame:
        """Atomically overwrite the table and read back the new version."""
        version = self.stage(df, batch_id)
        self.commit(version)
        return self.read(version)

    def stored_paths(self, version: Version) -> list[str]:
        """Return a version's commit marker paths, followed by its data directory."""
        markers = [
            name for name in self._markers() if Version(*name.split(".")[1:]) == version
        ]
        return [
            *(f"{self._commits.path}/{name}" for name in markers),
            self.location(version),
        ]

    def _markers(self) -> list[str]:
        return [name for name in self._commits.names() if name[0].isdigit()]


class PartitionedTable:
    """A table written by partition overwrite, which makes retries idempotent.

    The data is plain partitioned Parquet. A partition is committed by renaming its directory, which
    is atomic on HDFS and mounted file systems but not on object stores.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)

    def partitions(self, *parent_values: str) -> list[str]:
        """List the sorted partition values one level below ``parent_values``. Reads no data."""
        prefix = "".join(
            f"/{name}={value}" for name, value in zip(self.partition_by, parent_values)
        )
        folder = Folder(self.spark, self.path + prefix)
        return _list_partition_values(folder, self.partition_by[len(parent_values)])

    def read(self) -> DataFrame:
        """Read all partitions, or return an empty DataFrame if none has been written."""
        if not Folder(self.spark, self.path).exists():
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .selectExpr(*self.schema.names)
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""
        writer = _conform(df, self.schema).write.partitionBy(self.partition_by)
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.path
        )

    def replace_named_partitions(
        self, df: DataFrame, partition_values: Sequence[str]
    ) -> None:
        """Overwrite exactly the given partitions, truncating any that have no rows in ``df``."""
        (column,) = self.partition_by
        df = materialize(df.filter(F.col(column).isin(*partition_values)))
        self.replace_partitions(df)
        written_values = {value for (value,) in df.select(column).distinct().collect()}
        for value in (
            set(partition_values).intersection(self.partitions()) - written_values
        ):
            empty_df = create_empty_df(self.spark, self.schema).drop(column)
            empty_df.write.mode("overwrite").parquet(f"{self.path}/{column}={value}")


class IncrementalTable:
    """A merge-on-read table that is updated by writing only the changed rows.

    Each increment is written and committed separately, so updates are atomic and their cost scales
    with the increment, not the table. Reads apply ``merge`` to the stored rows. After
    ``compact_after`` increments, the rows are compacted into a new base to keep reads cheap.

    ``merge`` receives the rows with an extra ``increment`` column, which sorts in write order.
    Merging its own output with later increments must be equivalent to merging everything at once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        compact_after: int = 20,
    ):
        storage_schema = layout(schema, increment=StringType())
        self.schema = schema
        self._merge = merge
        self._compact_after = compact_after
        self._base = VersionedTable(spark, f"{path}/base", storage_schema)
        self._increments = VersionedTable(spark, f"{path}/increments", storage_schema)

    def increments(self) -> list[str]:
        """Return the sorted ids of all applied increments."""
        return sorted(self._last_writes())

    def read_increment(self, increment_id: str) -> DataFrame:
        """Read the rows of a single increment."""
        return self._increments.read(self._last_writes()[increment_id]).drop(
            "increment"
        )

    def apply(self, df: DataFrame, increment_id: str) -> None:
        """Write an increment and compact if needed. Reapplying an increment overwrites it."""
        self._increments.replace(
            df.withColumn("increment", F.lit(increment_id)), increment_id
        )
        uncompacted = self._after(self._base.current())
        if len(uncompacted) >= self._compact_after:
            latest_id = max(version.batch_id for version in uncompacted)
            self._base.replace(
                self.read().withColumn("increment", F.lit(latest_id)), latest_id
            )

    def read(self) -> DataFrame:
        """Read the table with all increments merged."""
        return self._merge(self.unmerged()).selectExpr(*self.schema.names)

    def unmerged(self) -> DataFrame:
        """Read the input to ``merge``: the rows of the base and all later increments."""
        spark = self._base.spark
        schema = self._base.schema
        base = self._base.current()
        paths = [self._increments.location(version) for version in self._after(base)]
        if base:
            paths.append(self._base.location(base))
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )

    def _last_writes(self) -> dict[str, Version]:
        return {version.batch_id: version for version in self._increments.history()}

    def _after(self, base: Version | None) -> list[Version]:
        latest_versions = self._last_writes().values()
        return [
            version
            for version in latest_versions
            if not base or version.batch_id > base.batch_id
        ]


def _list_partition_values(folder: Folder, column: str) -> list[str]:
    prefix = f"{column}="
    return [
        name.removeprefix(prefix) for name in folder.names() if name.startswith(prefix)
    ]
