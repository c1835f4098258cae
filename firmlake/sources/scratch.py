"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing here lives on an executor's disk or in its memory, so losing an executor loses no result.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from firmlake.errors import FirmlakeError
from firmlake.sources.filesystem import Folder

_MAX_SIZE_ESTIMATE = 2**2048

_scope_folder: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise FirmlakeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="firmlake-"))
    checkpoint_dir = configured_dir or sc.getCheckpointDir()
    return Folder(spark, f"{checkpoint_dir}/firmlake-{sc.applicationId}").qualified_path


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


class TemporaryFolder(Folder):
    """A unique scratch subdirectory that is deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, scratch_path(spark, prefix))

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_) -> None:
        self._files.delete(self._root, True)

    def remove(self, path: str) -> None:
        """Recursively delete a path inside this directory, which only holds data from this run."""
        if not path.startswith(f"{self.path}/") or ".." in path.split("/"):
            raise ValueError(f"{path} lies outside {self.path}")
        self._files.delete(self._to_path(path), True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the ``with`` block when it exits.

    A job's result is evaluated lazily from those tables, so write it out before leaving the block.
    """
    with TemporaryFolder(spark, "scope") as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def intermediate_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up with the innermost :func:`scratch_scope`, if any."""
    return f"{_scope_folder.get() or shared_root(spark)}/table-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, path: str | None = None, **options: int | str
) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back for reuse."""
    spark = rows.sparkSession
    path = path or intermediate_path(spark)
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_release(
    rows: DataFrame, path: str | None = None, **options: int | str
) -> DataFrame:
    """Call :func:`materialize`, then clean up the upstream shuffle files.

    Spark would keep them until its next full garbage collection, so a job with several consecutive
    large shuffles would need disk space for all of them at once.
    """
    spark = rows.sparkSession
    jvm_rdd = rows._jdf.rdd()
    rdd_backed_df = DataFrame(
        spark._jsparkSession.createDataFrame(jvm_rdd, rows._jdf.schema()), spark
    )
    materialized_df = materialize(rdd_backed_df, path, **options)
    jvm_rdd.cleanShuffleDependencies(True)
    return materialized_df


def materialize_in_buckets(
    rows: DataFrame, column: str, num_buckets: int, path: str, **options: int | str
) -> DataFrame:
    """Materialize ``rows`` like :func:`materialize_and_release`, bucketed by ``column``.

    Joins and aggregations on that column then avoid shuffling these rows. Spark reads bucketing
    metadata only from the catalog, so a table is registered and immediately dropped. It is
    external, so its files and the returned DataFrame remain valid.
    """
    spark = rows.sparkSession
    table_name = f"firmlake_{uuid.uuid4().hex}"
    jvm_rdd = rows._jdf.rdd()
    rdd_backed_df = DataFrame(
        spark._jsparkSession.createDataFrame(jvm_rdd, rows._jdf.schema()), spark
    )
    rdd_backed_df.write.bucketBy(num_buckets, column).saveAsTable(
        table_name, "parquet", path=path, **options
    )
    try:
        jvm_rdd.cleanShuffleDependencies(True)
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without triggering a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to reliable storage so that downstream plans start from the result.

    A checkpoint inherits its plan's size estimate, and every join multiplies estimates, so in a
    loop the digit count would keep doubling until planning stalls. Materializing to Parquet resets
    the estimate.
    """
    shared_root(rows.sparkSession)
    if estimated_bytes(rows) > _MAX_SIZE_ESTIMATE:
        return materialize(rows)
    return rows.checkpoint()


def cut_and_measure(rows: DataFrame, *agg_exprs: str) -> tuple[DataFrame, tuple]:
    """Return the result of :func:`truncate_lineage` and the values of the given SQL aggregates."""
    checkpointed_df = truncate_lineage(rows)
    return checkpointed_df, tuple(checkpointed_df.selectExpr(*agg_exprs).collect()[0])


def cut_and_count(rows: DataFrame, condition: str = "true") -> tuple[DataFrame, int]:
    """Return the result of :func:`truncate_lineage` and the count of rows matching ``condition``."""
    checkpointed_df, (count,) = cut_and_measure(rows, f"count_if({condition})")
    return checkpointed_df, count
