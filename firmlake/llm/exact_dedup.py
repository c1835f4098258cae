"""Sort-based exact deduplication using only built-in DataFrame functions.

Sampled splitters partition the normalised texts into ranges of roughly equal size. Spark's external
sort makes equal texts adjacent within a range, and each row's full text is compared with the
previous row's. A splitter may fall inside a duplicate group, so even a heavily skewed group is
spread across tasks; its runs are then merged by comparing the full text of their first rows.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.corpus import (
    corpus_bytes,
    select_document_texts,
    filter_documents,
    deterministic_rand,
    text_hash,
)
from firmlake.sources.scratch import materialize

RANGE_BYTES = 2**22
MAX_RANGES = 2**16
_SAMPLES_PER_RANGE = 8

# Matches any whitespace run except a single space, which is already normalised.
_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

_PREFIX_BYTES = 12
_DIGEST_DIGITS = 16
_CONTENT_DIGITS = 2 * _PREFIX_BYTES + _DIGEST_DIGITS


def find_exact_duplicates(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space,
    without trimming. The smallest id in each group is kept. Null and empty texts form one group.
    Repeated rows are ordinary duplicates: each counts in ``group_size``, and only one is ``kept``.

    ``range_bytes`` is the target text size of each sorted range. It never affects the result.
    """
    return _flag_duplicates(docs, range_bytes).drop("text_hash")


def drop_exact_duplicates(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, unchanged.

    Different texts that share an id are kept or dropped independently.
    """
    return filter_documents(docs, _flag_duplicates(docs, range_bytes).filter("kept"))


def _flag_duplicates(docs: DataFrame, range_bytes: int) -> DataFrame:
    texts = select_document_texts(docs)
    runs = materialize(
        _assign_duplicate_runs(
            _with_range_key(texts), _sample_splitters(texts, range_bytes)
        )
    )

    # At most two runs per range can cross a boundary, which bounds the size of this table.
    content_window = Window.partitionBy("cut_content")
    boundary_runs = runs.filter("cut_content IS NOT NULL").select(
        "range",
        "run",
        F.min("run_first_id").over(content_window).alias("whole_first_id"),
        F.sum("run_size").over(content_window).alias("whole_size"),
    )
    keep_id = F.coalesce("whole_first_id", "run_first_id")
    return runs.join(F.broadcast(boundary_runs), ["range", "run"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("whole_size", "run_size").alias("group_size"),
        (F.col("opens_run") & (F.col("doc_id") == keep_id)).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def _with_range_key(texts: DataFrame) -> DataFrame:
    """Compute the normalised ``content`` and its range-partitioning ``key``.

    The key sorts by leading bytes, then by digest to separate texts with a common prefix, then by
    id to separate duplicates. It is only used for partitioning: equality is checked on the content.
    """
    normalised = F.regexp_replace("text", _WHITESPACE_PATTERN, " ").cast("binary")
    contents = texts.select("doc_id", text_hash(), normalised.alias("content"))
    key = F.concat(
        F.rpad(F.hex(F.substring("content", 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, "0"),
        F.substring("text_sha256", 1, _DIGEST_DIGITS),
        F.lpad(F.hex("doc_id"), 16, "0"),
    )
    return contents.withColumn("text_sha256", F.sha2("content", 256)).withColumn(
        "key", key
    )


def _sample_splitters(texts: DataFrame, range_bytes: int) -> list[str]:
    """Return sorted range boundary keys from a sample weighted by text size."""
    total_bytes = corpus_bytes(texts)
    sample_size = _SAMPLES_PER_RANGE * min(
        MAX_RANGES, math.ceil(total_bytes / range_bytes)
    )
    sample = texts.filter(
        deterministic_rand("doc_id") * total_bytes
        < (F.octet_length("text") + 1.0) * sample_size
    )
    keys = sorted(
        {
            row.key
            for row in _with_range_key(sample)
            .select("key")
            .limit(2 * sample_size)
            .collect()
        }
    )
    return keys[_SAMPLES_PER_RANGE // 2 :: _SAMPLES_PER_RANGE]


def _bisect_splitters(key: Column, splitters: Column, num_splitters: int) -> Column:
    """Count the splitters less than or equal to ``key`` using binary search."""
    steps = F.lit([2**bit for bit in range(num_splitters.bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(splitters, index + step - 1) <= key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _assign_duplicate_runs(
    keyed_texts: DataFrame, splitter_keys: list[str]
) -> DataFrame:
    """Assign each row a ``range`` and a ``run`` of equal texts within that range.

    The first row of a run on a range boundary retains its text in ``cut_content``.
    """
    splitters = F.split(F.lit(",".join(splitter_keys)), ",")
    range_id = _bisect_splitters(F.col("key"), splitters, len(splitter_keys))
    with_range = keyed_texts.withColumn("range", range_id)

    content_key = F.substring("key", 1, _CONTENT_DIGITS)
    lower_bound = F.get(splitters, F.col("range") - 1)
    upper_bound = F.get(splitters, "range")
    is_boundary = lower_bound.startswith(content_key) | upper_bound.startswith(
        content_key
    )
    sort_window = Window.partitionBy("range").orderBy("content", "doc_id", "text_hash")
    with_run_starts = with_range.withColumns(
        {
            "place": F.row_number().over(sort_window),
            "opens_run": ~F.col("content").eqNullSafe(
                F.lag("content").over(sort_window)
            ),
        }
    )
    with_boundary = with_run_starts.withColumn(
        "cut_content", F.when(F.col("opens_run") & is_boundary, F.col("content"))
    )

    cumulative_window = Window.partitionBy("range").orderBy("place")
    runs = with_boundary.drop("content", "key").withColumn(
        "run", F.count_if("opens_run").over(cumulative_window)
    )
    run_window = Window.partitionBy("range", "run")
    return runs.drop("place").withColumns(
        {
            "run_first_id": F.min("doc_id").over(run_window),
            "run_size": F.count("*").over(run_window),
        }
    )
