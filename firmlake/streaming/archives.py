"""Streaming jobs that ingest archives on arrival and sessionize deliveries by inactivity gap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType, TimestampType

from firmlake.functions.times import utc_day
from firmlake.plans.bronze import ingest
from firmlake.plans.lake import Lake
from firmlake.schemas import FILE_IDENTITY_SCHEMA, layout
from firmlake.sources.landing import filter_delivery_archives, list_folder
from firmlake.sources.tables import IncrementalTable
from firmlake.streaming.job import StreamJob, format_micro_batch_id

# The slot count grows with time, not data volume, so the state only needs a few partitions.
_SLOT_PARTITIONS = 4
_SLOT_SCHEMA = layout(
    category=StringType(),
    slot=LongType(),
    first_file_at=TimestampType(),
    last_file_at=TimestampType(),
    archives=LongType(),
    total_bytes=LongType(),
)


class ArchiveIngest(StreamJob):
    """Ingests each micro-batch of files as a separate Bronze batch, named ``<series>_<number>``.

    This reuses batch ingestion, including its ledger and quarantine list. A full load treats all
    batches of a series as one delivery, so start a new series for each delivery.
    """

    def __init__(self, lake: Lake, series: str):
        super().__init__(lake.spark, f"{lake.root}/streams/{series}")
        self.lake = lake
        self.series = series

    def writer(self, file_stream: DataFrame) -> DataStreamWriter:
        return file_stream.writeStream.foreachBatch(self.apply)

    def apply(self, files: DataFrame, epoch_id: int) -> None:
        batch_id = f"{self.series}_{format_micro_batch_id(epoch_id)}"
        if "watched_folder" not in files.columns:
            ingest(self.lake, files, batch_id)
            return
        # Retry a quarantined file only after it changes, not on every trigger.
        quarantined = self.lake.quarantine.read().filter(F.col("batch_id") != batch_id)
        for (folder,) in files.take(1):
            listing = list_folder(self.spark, folder)
            ingest(
                self.lake,
                listing.join(quarantined, FILE_IDENTITY_SCHEMA.names, "left_anti"),
                batch_id,
            )

    def read(self) -> DataFrame:
        """Count ingested and quarantined archives and Bronze lines per category and UTC day."""
        bronze = self.lake.bronze.read()
        line_counts = bronze.groupBy(
            "batch_id", F.expr("archive_name AS file_path")
        ).count()
        ingested = self.lake.ledger.read().join(
            line_counts, ["batch_id", "file_path"], "left"
        )
        quarantined = (
            self.lake.quarantine.read().select(FILE_IDENTITY_SCHEMA.names).distinct()
        )
        return (
            filter_delivery_archives(
                ingested.unionByName(quarantined, allowMissingColumns=True)
            )
            .groupBy("category", utc_day(F.col("modified_at")).alias("arrival_day"))
            .agg(
                F.expr("count_if(batch_id IS NOT NULL) AS archives_consumed"),
                F.expr("count_if(batch_id IS NULL) AS archives_broken"),
                F.expr("coalesce(sum(count), 0) AS lines_landed"),
            )
        )


class DeliverySessions(StreamJob):
    """Groups each category's archives into sessions with no gap longer than ``gap_seconds``.

    The state holds one row per category and time slot. Slots are ``gap_seconds`` wide, so files in
    one slot always share a session. Sessions are built from slots at read time, so a late-arriving
    file can merge two sessions, and neither state size nor read cost grows with the file count.
    """

    def __init__(self, spark: SparkSession, root: str, gap_seconds: int = 3600):
        super().__init__(spark, root, _SLOT_PARTITIONS)
        self._gap_micros = gap_seconds * 1_000_000
        self._slots = IncrementalTable(
            spark, f"{root}/slots", _SLOT_SCHEMA, _latest_slots
        )

    def writer(self, file_stream: DataFrame) -> DataStreamWriter:
        event_micros = "unix_micros(modified_at)"
        slots = (
            filter_delivery_archives(file_stream)
            .groupBy(
                "category",
                F.expr(
                    f"{event_micros} - pmod({event_micros}, {self._gap_micros}) AS slot"
                ),
            )
            .agg(
                F.min("modified_at").alias("first_file_at"),
                F.max("modified_at").alias("last_file_at"),
                F.count("*").alias("archives"),
                F.sum("file_size").alias("total_bytes"),
            )
        )
        return slots.writeStream.outputMode("update").foreachBatch(self.apply)

    def apply(self, slots: DataFrame, epoch_id: int) -> None:
        self._slots.apply(slots, format_micro_batch_id(epoch_id))

    def read(self) -> DataFrame:
        """Return one row per session, including sessions that are still open."""
        slot_window = Window.partitionBy("category").orderBy("slot")
        gap = F.unix_micros("first_file_at") - F.unix_micros(
            F.lag("last_file_at").over(slot_window)
        )
        return (
            self._slots.read()
            .withColumn("starts_session", gap > self._gap_micros)
            .withColumn("session", F.count_if("starts_session").over(slot_window))
            .groupBy("category", "session")
            .agg(
                F.min("first_file_at").alias("first_file_at"),
                F.max("last_file_at").alias("last_file_at"),
                F.sum("archives").alias("archives"),
                F.sum("total_bytes").alias("total_bytes"),
            )
            .drop("session")
        )


def _latest_slots(slots: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*_SLOT_SCHEMA.names), "increment").alias("latest")
    return slots.groupBy("category", "slot").agg(latest).select("latest.*")
