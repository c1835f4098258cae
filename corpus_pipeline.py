"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last return rows of ``docs`` unmodified.
"""

from pyspark.sql import DataFrame, SparkSession

from firmlake.llm.exact_dedup import drop_exact_duplicates
from firmlake.llm.language_id import drop_unidentified, fit_language_identifier
from firmlake.llm.mixing import mix_documents
from firmlake.llm.queries import read_corpus_table, training_pieces
from firmlake.llm.simhash import drop_near_duplicates
from firmlake.sources.scratch import intermediate_path, materialize, scratch_scope


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the corpus labels and drop documents it cannot identify."""
    return drop_unidentified(docs, fit_language_identifier(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the smallest id in each group."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance <= 4), keeping the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources weighted by the square root of their size, dropping excess documents."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into 4,096-token sequences: one row per chunk, with its ids."""
    return training_pieces(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory and read back for the
    next stage. The stage's scratch data is then cleaned up.
    """
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        result_path = intermediate_path(spark)
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), result_path)
    return docs
