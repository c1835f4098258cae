"""Run this package's Python code on Spark executors, over Arrow batches of bounded size."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import firmlake
from firmlake.functions.arrays import portions
from firmlake.sources.filesystem import Folder
from firmlake.sources.scratch import scratch_path

PORTION_BYTES = 2**20

Batches = Iterator[pa.RecordBatch]

_shipped_applications: set[str] = set()
_shipping_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on all current and future executors without installing it."""
    context = spark.sparkContext
    with _shipping_lock:
        if context.applicationId in _shipped_applications:
            return
        package_dir = Path(firmlake.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder, name = f"{scratch_path(spark, 'firmlake')}.zip".rsplit("/", 1)
        Folder(spark, folder).create_file(name, buffer.getvalue())
        context.addPyFile(f"{folder}/{name}")
        _shipped_applications.add(context.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Ship this package to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def in_portions(
    batches: Batches, column: str, target_bytes: int = PORTION_BYTES
) -> Batches:
    """Split batches at row boundaries into chunks with about ``target_bytes`` in ``column``."""
    for batch in batches:
        for row_slice in portions(
            pc.binary_length(batch[column]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]
