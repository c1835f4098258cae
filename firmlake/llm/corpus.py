"""The corpus input contract and the DataFrame transformations shared by the operators.

A corpus has an integer ``doc_id`` and a string ``text``. Every operator follows the same rules:
other columns are ignored regardless of name, null text is treated as empty, rows with a null id are
dropped because no result could reference them, and an empty corpus produces an empty result.
Deduplicating rows with the same id is deterministic across runs and task retries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.sources.scratch import materialize

MAX_CLASSES = 512


def select_document_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and treating null text as empty."""
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    return texts_df.filter("doc_id IS NOT NULL")


def corpus_bytes(texts_df: DataFrame) -> int:
    """Return the total UTF-8 text size, plus one byte per row so that empty texts count."""
    return texts_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0


def text_hash() -> Column:
    """Hash ``text`` with XXH64 (Spark's seed, 42) to distinguish texts that share an id."""
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")


def filter_documents(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row of ``docs_df`` per ``doc_id`` and ``text_hash`` in ``keys_df``."""
    join_keys = ["doc_id", "text_hash"]
    hashed_df = docs_df.select(
        F.col("doc_id").cast("long"), text_hash(), F.struct("*").alias("document")
    )
    matched_df = hashed_df.join(keys_df.select(join_keys), join_keys, "left_semi")
    return matched_df.groupBy(join_keys).agg(first_document_by()).select("document.*")


def first_document_by(*order: Column) -> Column:
    """Aggregate to the first ``document`` struct by ``order``, breaking ties by content hash."""
    tie_break = deterministic_rand(F.col("document").cast("string"))
    return F.min_by("document", F.struct(*order, tie_break)).alias("document")


def deterministic_rand(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom number in [0, 1), stable across runs and task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def sample_per_class(df: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` documents per class as ``doc_id``, label and zero-based ``rank``.

    Each class is first downsampled map-side to about twice the limit, so no task has to process an
    entire class. Raises ``ValueError`` if there are more than ``MAX_CLASSES`` classes.
    """
    labelled_df = df.select("doc_id", label_col).dropna()
    sizes_df = materialize(
        labelled_df.groupBy(label_col).agg(F.count("*").alias("class_size"))
    )
    if sizes_df.count() > MAX_CLASSES:
        raise ValueError(f"cannot learn more than {MAX_CLASSES} values of {label_col}")
    joined_df = labelled_df.join(F.broadcast(sizes_df), label_col)
    sampled_df = joined_df.filter(
        deterministic_rand("doc_id") * F.col("class_size") < 2 * limit
    )
    window = Window.partitionBy(label_col).orderBy(
        deterministic_rand("doc_id"), "doc_id"
    )
    distinct_df = sampled_df.select("doc_id", label_col).distinct()
    ranked_df = distinct_df.withColumn("rank", F.row_number().over(window) - 1)
    return ranked_df.filter(F.col("rank") < limit)
