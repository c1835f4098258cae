"""Shared sources and the base class for streaming jobs."""

import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

# By default Spark ignores a file that is a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_table_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in or below ``folder``, including late-arriving files."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.schema(schema).parquet(folder)


def read_landing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one ``watched_folder`` row per trigger, prompting ``ArchiveIngest`` to rescan the folder.

    Spark's file source would skip empty files and names that start with '_' or '.', and would
    miss a corrected file that is re-uploaded under the same name.
    """
    rate_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return rate_df.select(F.lit(folder).alias("watched_folder"))


def format_micro_batch_id(epoch_id: int) -> str:
    """Zero-pad a micro-batch number so it sorts lexicographically. A replay gets the same ID."""
    return f"{epoch_id:010d}"


class StreamJob(ABC):
    """A streaming query with its output table and checkpoint under ``root``.

    No job sets a watermark, so late data is never dropped. After a stop or a crash, restarting
    with the same ``root`` and source neither loses nor duplicates rows.

    A stateful job uses ``state_partitions`` state store partitions, defaulting to the session's
    shuffle partition count. This number cannot be changed after the first start.
    """

    def __init__(
        self, spark: SparkSession, root: str, state_partitions: int | None = None
    ):
        self.spark = spark
        self.root = root
        self.state_partitions = state_partitions

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer that processes ``stream_df`` into the output table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the output table."""

    def start(self, stream_df: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that triggers once per ``interval``."""
        return self._start(stream_df, processingTime=interval)

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self._start(stream_df, availableNow=True).awaitTermination()

    def session_settings(self) -> dict[str, str]:
        """Return this query's overrides of the caller's Spark session config."""
        return (
            {_SHUFFLE_PARTITIONS_KEY: str(self.state_partitions)}
            if self.state_partitions
            else {}
        )

    def _start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        if overrides := self.session_settings():
            stream_df = _bind_to_new_session(stream_df, overrides)
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.root}/progress"
        )
        return writer.trigger(**trigger).start()


def _bind_to_new_session(stream_df: DataFrame, overrides: dict[str, str]) -> DataFrame:
    """Bind a stream to an isolated session, so its config overrides do not affect other jobs."""
    spark = stream_df.sparkSession
    view_name = f"firmlake_{uuid.uuid4().hex}"
    new_session = spark.newSession()
    inherited_config = dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
    for name, value in (inherited_config | overrides).items():
        new_session.conf.set(name, value)
    stream_df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
