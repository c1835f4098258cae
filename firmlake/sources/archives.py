"""Read text lines from ZIP archives.

A ZIP member is not splittable, and its checksum can only be verified after a full read. Each
archive is therefore decompressed once, by a single task, into a Parquet table of small blocks. All
later steps, from dropping corrupt archives to decoding and splitting lines, are parallelized by
block, even when one archive holds a third of the input.
"""

from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firmlake.functions.text import LATIN_1, UTF_8, decode_bytes
from firmlake.schemas import FILE_IDENTITY_SCHEMA
from firmlake.sources import unzip
from firmlake.sources.scratch import estimated_bytes, materialize

cloudpickle.register_pickle_by_value(unzip)

DETECT_ENCODING = "detect"
ENCODINGS = (UTF_8, LATIN_1, DETECT_ENCODING)

# A row group is the smallest unit a task can read, and is held in memory while being read.
_SMALL_ROW_GROUPS = {"parquet.block.size": 16 * 1024 * 1024}
_MAX_BROADCAST_NAMES = 100_000
# Compressed bytes per task: the target maximum, and the minimum that justifies a task.
_BYTES_PER_TASK = 2**27
_MIN_BYTES_PER_TASK = 2**21

_ARCHIVE_COLUMNS = [*FILE_IDENTITY_SCHEMA.names, "category"]
_REPORT_COLUMNS = [
    "outcome",
    "member_name",
    "member_bytes",
    "line_count",
    "ignored_members",
    "error_text",
]


@dataclass(frozen=True)
class UnpackResult:
    """The materialized output of unpacking, with counts of valid and corrupt archives."""

    rows: DataFrame
    sound: int
    broken: int

    def reports(self) -> DataFrame:
        """Return one report row per archive, in the same format as :func:`verify_archives`."""
        return _select_reports(self.rows)

    def lines(self, encoding: str = UTF_8) -> DataFrame:
        """Return all lines from the valid archives, numbered from 1 within each member.

        With UTF-8, undecodable bytes become U+FFFD. With ``DETECT_ENCODING``, a member is decoded
        as UTF-8 if fully valid and as ISO-8859-1 otherwise; ``source_encoding`` records which.
        """
        blocks = self.rows.where("outcome IS NULL")
        if self.broken:
            corrupt_paths = self.rows.where("outcome = 'broken'").select("file_path")
            # Without a hint, Spark estimates this list at full table size and shuffles all text.
            if self.broken <= _MAX_BROADCAST_NAMES:
                corrupt_paths = F.broadcast(corrupt_paths)
            blocks = blocks.join(corrupt_paths, "file_path", "left_anti")
        member_columns = [
            "file_path",
            "category",
            "member_no",
            "member_name",
            "source_encoding",
        ]
        lines = F.posexplode(F.split(_decoded_text(), "\n")).alias("offset", "line")
        return (
            _with_encoding(blocks, encoding)
            .select(*member_columns, "lines_before", lines)
            .selectExpr(*member_columns, "lines_before + offset + 1 AS line_no", "line")
        )


def verify_archives(archives: DataFrame, *, all_members: bool = False) -> DataFrame:
    """Verify checksums and return one report row per archive, discarding the contents.

    ``outcome`` is 'ok', 'no_member' or 'broken'. Only the first file member is read, unless
    ``all_members`` is set; ``ignored_members`` counts the skipped members.
    """
    return _select_reports(_unzip(archives, all_members=all_members, with_text=False))


def unpack_archives(archives: DataFrame, *, all_members: bool = False) -> UnpackResult:
    """Decompress each archive's first file member, or all members, into an intermediate table."""
    unzipped = _unzip(archives, all_members=all_members, with_text=True)
    materialized = materialize(unzipped, **_SMALL_ROW_GROUPS)
    counts = materialized.selectExpr(
        "count_if(outcome != 'broken')", "count_if(outcome = 'broken')"
    )
    return UnpackResult(materialized, *counts.first())


def _unzip(archives: DataFrame, **options: bool) -> DataFrame:
    if "file_bytes" in archives.columns:
        partitioned = _repartition_archives(
            archives.select(*_ARCHIVE_COLUMNS, "file_bytes")
        )
    else:
        partitioned = repartition_by_file_size(
            archives.select(*_ARCHIVE_COLUMNS, "folder_uri")
        )
    return partitioned.mapInArrow(
        partial(unzip.unzip_batches, **options), from_arrow_schema(unzip.OUTPUT_SCHEMA)
    )


def _repartition_archives(archives: DataFrame) -> DataFrame:
    """Repartition the archives if their table has too few input splits to use all cores."""
    num_cores = archives.sparkSession.sparkContext.defaultParallelism
    total_bytes = estimated_bytes(archives)
    num_tasks = min(num_cores, total_bytes // _MIN_BYTES_PER_TASK)
    has_few_splits = total_bytes < num_cores * _BYTES_PER_TASK
    return (
        archives.repartition(num_tasks, "file_path")
        if has_few_splits and num_tasks > 1
        else archives
    )


def repartition_by_file_size(listing: DataFrame) -> DataFrame:
    """Distribute similarly sized files round-robin, scaling partitions to cores and total bytes.

    A listing is tiny regardless of its file sizes, so Spark would assign it to only a few tasks.
    Hash partitioning would often put two of the largest archives in the same task.
    """
    num_files, total_bytes = listing.selectExpr(
        "count(*)", "coalesce(sum(file_size), 0)"
    ).collect()[0]
    num_cores = listing.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        1,
        min(
            num_files,
            max(num_cores, total_bytes // _BYTES_PER_TASK),
            total_bytes // _MIN_BYTES_PER_TASK,
        ),
    )
    size_bucket = F.length(F.hex("file_size"))
    rank = F.row_number().over(
        Window.partitionBy(size_bucket).orderBy("file_size", "file_path")
    )
    assignments = listing.withColumn(
        "task", F.pmod(F.hash(size_bucket), F.lit(num_tasks)) + rank
    )
    return assignments.repartitionById(num_tasks, "task").drop("task")


def _select_reports(df: DataFrame) -> DataFrame:
    return df.where("outcome IS NOT NULL").select(*_ARCHIVE_COLUMNS, *_REPORT_COLUMNS)


def _with_encoding(blocks: DataFrame, encoding: str) -> DataFrame:
    if encoding not in ENCODINGS:
        raise ValueError(f"encoding must be one of {ENCODINGS}, not {encoding!r}")
    if encoding != DETECT_ENCODING:
        return blocks.withColumn("source_encoding", F.lit(encoding))
    is_utf_8 = F.bool_and(F.is_valid_utf8(F.col("text").cast("string")))
    member_encodings = blocks.groupBy("file_path", "member_no").agg(
        F.when(is_utf_8, UTF_8).otherwise(LATIN_1).alias("source_encoding")
    )
    # Materialize so Spark knows the size and can broadcast or split a skewed archive's partition.
    return blocks.join(materialize(member_encodings), ["file_path", "member_no"])


def _decoded_text() -> Column:
    text = F.col("text")
    is_latin_1 = F.col("source_encoding") == LATIN_1
    return F.when(is_latin_1, decode_bytes(text, LATIN_1)).otherwise(
        decode_bytes(text, UTF_8)
    )
