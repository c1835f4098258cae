"""Queries that run each operator with its production settings on a directory of Parquet tables.

The results are audit reports, so output texts and token ids are replaced by their checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm.embedding_dedup import find_similar_vectors
from firmlake.llm.exact_dedup import find_exact_duplicates
from firmlake.llm.language_id import fit_language_identifier, identify_languages
from firmlake.llm.lm_scoring import score_documents
from firmlake.llm.mixing import schedule_sources
from firmlake.llm.packing import pack_by_retrieval
from firmlake.llm.pitman_yor import fit_pitman_yor
from firmlake.llm.quality import classify_quality
from firmlake.llm.simhash import find_near_duplicates
from firmlake.llm.suffix_dedup import remove_duplicate_spans
from firmlake.llm.token_files import read_token_files, write_token_files
from firmlake.llm.tokenizing import Vocabulary, resolve_tokenizer_path
from firmlake.sources.scratch import intermediate_path

TOKENIZER = "word_bpe_49k.json"
STORED_END_ID = 1
PACKED_END_ID = 2
SEQUENCE_TOKENS = 4096


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's matches and cluster at a cosine similarity of at least 0.9."""
    return find_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash (four-word shingles) and cluster at Hamming distance <= 4."""
    docs = read_corpus_table(spark, data_dir)
    flagged = find_near_duplicates(docs, shingle_words=4, max_distance=4)
    return flagged.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's position in a mixture that weights sources by sqrt(size)."""
    return schedule_sources(read_corpus_table(spark, data_dir))


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back their offsets, lengths and checksums."""
    path = path or intermediate_path(spark)
    vocabulary = Vocabulary(spark, resolve_tokenizer_path(TOKENIZER, tokenizer_dir))
    write_token_files(
        read_corpus_table(spark, data_dir), path, vocabulary, STORED_END_ID
    )
    return read_token_files(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 1/4 of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _holdout_flag(folds=4, fold=2)
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "cross_entropy", "rejected"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out 1/7 of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _holdout_flag(folds=7, fold=2)
    model = fit_pitman_yor(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the document chunks packed into 4,096-token sequences, grouped by similarity."""
    return training_pieces(read_corpus_table(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` with the production settings; return chunks with their token ids and CRC32."""
    vocabulary = Vocabulary(
        docs.sparkSession, resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    )
    chunks = pack_by_retrieval(docs, vocabulary, PACKED_END_ID, SEQUENCE_TOKENS)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 1/5 of the labels from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _holdout_flag(folds=5, fold=0)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = classify_quality(docs, labels, cutoff=0.3)
    return scored.select("doc_id", held_out, "score", "predicted", "strength")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing duplicate spans of at least 100 bytes."""
    return remove_duplicate_spans(
        read_corpus_table(spark, data_dir), min_length=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and which member is kept."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir))


def _holdout_flag(folds: int, fold: int) -> Column:
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return (assigned_fold == fold).alias("held_out")
