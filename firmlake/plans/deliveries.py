"""Select the Bronze lines of the delivery used to overwrite a Silver table.

A batch run ingests a delivery as one batch. A streaming run ingests it as multiple micro-batches,
named ``<series>_<number>``, which must be read together to get the full delivery.
"""

import re
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.plans.lake import Lake
from firmlake.sources.filesystem import Folder
from firmlake.sources.scratch import materialize


def delivery_of(batch_id: str) -> str:
    """Return the delivery id: the series prefix of a micro-batch, otherwise the batch id itself."""
    return re.sub(r"_[0-9]{10}\Z", "", batch_id)


def to_epoch_micros(timestamp: datetime) -> int:
    return (timestamp - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)


def record_ingestion_time(lake: Lake, batch_id: str, ingested_at: datetime) -> None:
    """Record the ingestion time as a marker file, so selecting a batch needs no Bronze scan."""
    _ingestion_metadata_folder(lake).create_marker(
        f"{to_epoch_micros(ingested_at):020d}.{batch_id}"
    )


def get_ingestion_times(lake: Lake, category: str) -> dict[str, int]:
    """Return the latest ``ingested_at`` of each batch in a category, in epoch microseconds.

    Only batches without a marker file, written outside the ingestion job, are scanned.
    """
    markers = [
        name.split(".")
        for name in _ingestion_metadata_folder(lake).names()
        if name[0].isdigit()
    ]
    batch_ids = set(lake.bronze.partitions(category))
    ingestion_times = {
        batch_id: int(micros) for micros, batch_id in markers if batch_id in batch_ids
    }
    if unmarked_batch_ids := batch_ids - ingestion_times.keys():
        lines = _read_batch_lines(lake, category, sorted(unmarked_batch_ids))
        ingestion_times |= (
            lines.groupBy("batch_id").agg(F.unix_micros(F.max("ingested_at"))).collect()
        )
    return ingestion_times


def get_latest_delivery(ingestion_times: dict[str, int]) -> str | None:
    """Return the delivery id of the last ingested batch, breaking ties by highest batch id."""
    return (
        delivery_of(
            max(ingestion_times, key=lambda batch: (ingestion_times[batch], batch))
        )
        if ingestion_times
        else None
    )


def read_delivery_lines(lake: Lake, category: str, run_id: str) -> DataFrame | None:
    """Read the run's delivery, falling back to the latest one. Return None if there is none.

    If an archive was redelivered during a streaming delivery, only its latest version is kept.
    """
    batch_ids, delivery_id = lake.bronze.partitions(category), delivery_of(run_id)
    if delivery_id not in map(delivery_of, batch_ids):
        delivery_id = get_latest_delivery(get_ingestion_times(lake, category))
    delivery_batch_ids = [
        batch_id for batch_id in batch_ids if delivery_of(batch_id) == delivery_id
    ]
    if not delivery_batch_ids:
        return None
    lines = _read_batch_lines(lake, category, delivery_batch_ids)
    if len(delivery_batch_ids) == 1:
        return lines
    latest_versions = materialize(
        lines.groupBy("archive_name").agg(F.max("batch_id").alias("batch_id"))
    )
    return lines.join(latest_versions, ["archive_name", "batch_id"], "left_semi")


def _ingestion_metadata_folder(lake: Lake) -> Folder:
    return Folder(lake.spark, f"{lake.root}/bronze/landed")


def _read_batch_lines(lake: Lake, category: str, batch_ids: list[str]) -> DataFrame:
    lines = lake.bronze.read().filter(F.col("category") == category)
    return lines.filter(F.col("batch_id").isin(batch_ids))
