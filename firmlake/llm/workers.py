"""Helpers for running this package's Python code on corpus texts in size-bounded chunks."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.workers import (
    PORTION_BYTES,
    Batches,
    in_portions,
    map_batches,
    ship_package,
)

__all__ = [
    "PORTION_BYTES",
    "Batches",
    "in_portions",
    "map_batches",
    "map_texts",
    "ship_package",
]


def map_texts(
    texts: DataFrame,
    func: Callable[[np.ndarray, list[bytes]], Iterable[pa.RecordBatch]],
    schema: str,
    chunk_bytes: int = PORTION_BYTES,
) -> DataFrame:
    """Apply ``func`` to the document ids and complete UTF-8 texts of each chunk."""

    def process_chunks(batches: Batches) -> Batches:
        for chunk in in_portions(batches, "text", chunk_bytes):
            yield from func(chunk["doc_id"].to_numpy(), chunk["text"].to_pylist())

    return map_batches(
        texts.select("doc_id", F.col("text").cast("binary")), process_chunks, schema
    )
