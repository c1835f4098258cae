import pytest

from firmlake.llm.quality import (
    classify_quality,
    extract_document_features,
    fit_strength_model,
)
from firmlake.llm.queries import quality_scores
from tests.llm.corpora import (
    documents,
    edge_case_texts,
    prose,
    read_sample_table,
    with_clashing_columns_and_null_row,
)
from tests.support.build import table
from tests.support.compare import assert_rows

LABEL_SCHEMA = "doc_id long, quality int"


def make_noisy_text(seed, num_noise_words):
    """Generate prose with the first ``num_noise_words`` words replaced by noise."""
    return " ".join(
        ["$$$###"] * num_noise_words + prose(seed, 100).split()[num_noise_words:]
    )


def test_held_out_accuracy(spark, sample_corpus):
    rows = quality_scores(spark, sample_corpus).toPandas()
    assert len(rows) == 1000 and rows.score.between(0, 1).all()
    assert (rows.predicted == (rows.score >= 0.3)).all()
    held_out = rows[rows.held_out].merge(read_sample_table(sample_corpus, "labels"))
    assert (held_out.predicted == held_out.quality).mean() > 0.97
    assert (
        held_out[held_out.quality == 0].score.max()
        < held_out[held_out.quality == 1].score.min()
    )


def test_pairwise_preferences_recover_full_ranking(spark):
    features = extract_document_features(
        documents(spark, {n: make_noisy_text(n, n) for n in range(80)})
    )
    pairs = [(n, n + 10) for n in range(0, 70, 2)] + [(1, 999), (None, 3)]
    strength = fit_strength_model(
        features, table(spark, "winner long, loser long", pairs), max_pairs=99
    )
    ranked = (
        features.where("doc_id % 2 = 1").withColumn("strength", strength).toPandas()
    )
    assert ranked.strength.rank().corr(ranked.doc_id) < -0.98


def test_edge_case_rows_with_quantile_threshold(spark):
    noisy_texts = {100 + n: make_noisy_text(n, n) for n in range(85)}
    rows = [*edge_case_texts().items(), *noisy_texts.items(), (4, prose(1))]
    label_rows = [(doc_id, int(doc_id < 140)) for doc_id in noisy_texts] * 2
    labels = table(
        spark, LABEL_SCHEMA, [*label_rows, (4, None), (None, 1), (0, 1), (777, 0)]
    )
    docs = with_clashing_columns_and_null_row(documents(spark, rows))
    predictions = classify_quality(
        docs, labels, drop_share=0.25, sample_documents=30
    ).toPandas()
    assert len(predictions) == 100 and predictions.score.between(0, 1).all()
    assert (predictions.predicted == 0).sum() == pytest.approx(25, abs=1)
    assert set(predictions.nsmallest(4, "score").doc_id) == {-5, 0, 1, 10}
    assert predictions[predictions.doc_id.isin([4, 5])].score.nunique() == 1


@pytest.mark.parametrize("marks", [[], [(1, 0)]])
def test_all_texts_with_words_pass_when_a_label_class_is_missing(spark, marks):
    docs = documents(spark, {1: prose(1), 2: "$$$", 3: None})
    predictions = classify_quality(docs, table(spark, LABEL_SCHEMA, marks))
    assert_rows(predictions.select("doc_id", "predicted"), [(1, 1), (2, 1), (3, 0)])


def test_empty_corpus(spark):
    assert classify_quality(
        documents(spark, {}), table(spark, LABEL_SCHEMA, [(1, 1), (2, 0)])
    ).isEmpty()
