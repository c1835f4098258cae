import os

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from firmlake.llm.queries import read_corpus_table
from firmlake.llm.token_files import read_token_files, write_token_files
from firmlake.sources.landing import to_arrow_uri
from firmlake.sources.scratch import intermediate_path, materialize, scratch_scope
from tests.llm.brute_force import hamming_components, simhash, split_words
from tests.llm.corpora import (
    documents,
    edge_case_texts,
    prose,
    with_clashing_columns_and_null_row,
)
from tests.support.build import table
from tests.support.compare import assert_rows


def test_each_stage_processes_previous_stage_output(spark, sample_corpus):
    sample_df = read_corpus_table(spark, sample_corpus).where("doc_id < 400")
    sample_df = sample_df.withColumn(
        "source", F.expr("IF(doc_id % 5 = 0, 'books', 'web')")
    )
    rejected_texts = [None, "", "12345", prose(1, 200, "cc")]
    unlabelled_rows = [
        (2000 + n, text, None, None, None) for n, text in enumerate(rejected_texts)
    ]
    unlabelled_df = table(spark, sample_df.schema.toNullable(), unlabelled_rows)
    docs = with_clashing_columns_and_null_row(
        sample_df.union(sample_df.where("doc_id < 9")).union(unlabelled_df)
    )
    columns, stage_outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_corpus))
        assert docs.columns == columns
        stage_outputs[name] = dict(docs.select("doc_id", "text").collect())

    identified, exact_deduped, near_deduped, mixed = stage_outputs.values()
    assert max(identified) < 2000 and len(identified) >= 395
    min_id_by_text = {
        " ".join(identified[i].split()): i for i in sorted(identified, reverse=True)
    }
    assert set(min_id_by_text.values()) <= set(exact_deduped) < set(identified)
    components = hamming_components(
        {i: simhash(text) for i, text in exact_deduped.items()}, 4
    )
    assert set(near_deduped) == set(components.values())
    book_ids = {doc_id for doc_id in near_deduped if doc_id % 5 == 0}
    assert book_ids < set(mixed) < set(near_deduped) and docs.count() == len(mixed)
    assert len(mixed) == pytest.approx(3 * len(book_ids), rel=0.05)

    pieces = corpus_pipeline.packing(spark, docs, sample_corpus).toPandas()
    token_counts = pieces.groupby("doc_id").length.sum()
    assert set(token_counts.index) == set(mixed)
    assert all(
        token_counts[doc_id] > len(split_words(text)) for doc_id, text in mixed.items()
    )


@pytest.mark.parametrize("texts", [edge_case_texts(), {}], ids=["odd", "empty"])
def test_full_run_leaves_only_stage_outputs_in_scratch_dir(spark, tmp_path, texts):
    docs = documents(spark, texts).selectExpr(
        "*", "'aa' AS lang", "string(NULL) AS source"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    with scratch_scope(spark):
        pieces = corpus_pipeline.run(spark, str(tmp_path))
        packed_ids = {row.doc_id for row in pieces.select("doc_id").collect()}
        scratch_dir = os.path.dirname(to_arrow_uri(intermediate_path(spark)))
        assert len(os.listdir(scratch_dir)) == len(corpus_pipeline.STAGES)
    assert packed_ids >= {4, 9, -(2**63)} & set(texts) and not packed_ids & {
        -5,
        0,
        1,
        5,
        6,
        10,
    }


def test_ignores_files_from_failed_task_attempts(
    spark, tmp_path, vocabulary, plain_ids
):
    class FailOnceVocabulary:
        """Fail the first attempt of each task after it has written some shards."""

        id_type, calls, inner = vocabulary.id_type, 0, vocabulary

        def require_id(self, token_id):
            self.inner.require_id(token_id)

        def encode(self, texts, end_id):
            self.calls += 1
            if self.calls == 9 and TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is gone")
            return self.inner.encode(texts, end_id)

    texts = {n: prose(n) for n in range(60)}
    manifest = write_token_files(
        documents(spark, texts), str(tmp_path), FailOnceVocabulary(), 1, 400
    )
    assert len(list(tmp_path.glob("shards/*.ids"))) > manifest.count()
    stored_df = read_token_files(spark, str(tmp_path)).select("doc_id", "n_tokens")
    assert_rows(stored_df, [(n, len(plain_ids(text)) + 1) for n, text in texts.items()])
