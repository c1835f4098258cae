import random
import string

import numpy as np
import pytest

from firmlake.llm.kneser_ney import CharacterModel, extract_ngrams
from firmlake.llm.language_id import (
    drop_unidentified,
    fit_language_identifier,
    identify_languages,
)
from firmlake.llm.queries import predicted_languages
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    edge_case_texts,
    prose,
    read_sample_table,
    with_clashing_columns_and_null_row,
)
from tests.support.build import table
from tests.support.compare import assert_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, prose(n, 60, ["aa", "cc"][n % 2]), ["aa", "cc"][n % 2]) for n in range(200)
    ]
    edge_case_rows = [
        (200, None, "xx"),
        (201, "123", "xx"),
        (202, prose(1, 60, "bb"), None),
        rows[0],
    ]
    docs = with_clashing_columns_and_null_row(
        table(spark, LABELLED_SCHEMA, rows + edge_case_rows)
    )
    return fit_language_identifier(docs, sample_documents=60)


def test_probabilities_sum_to_one_and_lower_orders_use_continuation_counts():
    (ngrams,) = extract_ngrams(["xq " * 50 + "ab cb db eb"], 3)
    model = CharacterModel.fit(ngrams.distinct, np.bincount(ngrams.occurrences))

    def get_probability(ngram):
        return 2 ** -model.bits(np.array([[*map(ord, ngram)]], np.uint32))[0]

    for context in (" x", "ab", "zz"):
        assert sum(get_probability(context + char) for char in " xqabcde") > 0.5
        all_continuations = np.array(
            [[*map(ord, context), code_point] for code_point in range(2**16)], np.uint32
        )
        assert (2 ** -model.bits(all_continuations)).sum() == pytest.approx(1)
    # 'q' is far more frequent, but 'b' follows more distinct characters.
    assert get_probability("zzb") > get_probability("zzq")


def test_pruned_ngrams_still_contribute_to_counts(spark):
    text = prose(1, 300)
    (ngrams,) = extract_ngrams([text], 4)
    full_model = CharacterModel.fit(ngrams.distinct, np.bincount(ngrams.occurrences))
    docs = table(spark, LABELLED_SCHEMA, [(1, text, "aa")])
    (pruned_model,) = fit_language_identifier(docs, max_grams=20).models

    lower_order_bits = [
        CharacterModel(model.levels[:-1]).bits(ngrams.distinct)
        for model in (pruned_model, full_model)
    ]
    assert lower_order_bits[0] == pytest.approx(lower_order_bits[1])
    pruned_probs, full_probs = (
        model.levels[-1][0][ngrams.distinct] for model in (pruned_model, full_model)
    )
    assert np.count_nonzero(pruned_probs) == 20
    assert pruned_probs[pruned_probs > 0] == pytest.approx(full_probs[pruned_probs > 0])
    all_continuations = np.tile(ngrams.distinct[pruned_probs.argmax()], (2**16, 1))
    all_continuations[:, -1] = np.arange(2**16)
    assert (2 ** -pruned_model.bits(all_continuations)).sum() == pytest.approx(1)


def test_held_out_accuracy(spark, sample_corpus):
    predictions = (
        predicted_languages(spark, sample_corpus)
        .toPandas()
        .merge(read_sample_table(sample_corpus))
    )
    held_out = predictions[predictions.held_out]
    assert len(predictions) == 1000 and 200 < len(held_out) < 300
    assert (held_out.lang_pred == held_out.lang).mean() > 0.99
    assert predictions.score.between(0, 1).all() and held_out.rejected.mean() < 0.02


def test_rejects_only_texts_in_unknown_languages(spark, identifier):
    assert identifier.languages == ["aa", "cc"]
    languages = list(SYLLABLES)
    texts = {n: prose(1000 + n, 10 + n, languages[n % 3]) for n in range(90)}
    texts[91] = "".join(random.Random(0).choices(string.ascii_lowercase + " ", k=500))
    docs = with_clashing_columns_and_null_row(documents(spark, texts))
    identified_df = drop_unidentified(docs, identifier)
    assert identified_df.columns == docs.columns
    assert_rows(identified_df.select("doc_id"), [(n,) for n in texts if n % 3 != 1])


def test_handles_edge_case_rows(spark, identifier):
    # The long text's dominant language is detected only if the whole text is read.
    long_text = f"{prose(1, 90_000, 'aa')} {prose(1, 150_000, 'cc')}"
    rows = [
        *edge_case_texts().items(),
        (20, "12 + 3 = 15!"),
        (21, long_text),
        (4, prose(1)),
    ]
    predictions = identify_languages(
        with_clashing_columns_and_null_row(documents(spark, rows)), identifier
    ).toPandas()
    assert len(predictions) == len(rows) and predictions.score.between(0, 1).all()
    undetermined = predictions[predictions.lang_pred == "und"]
    assert sorted(undetermined.doc_id) == [-5, 0, 1, 10, 20]
    assert undetermined.rejected.all() and (undetermined.score == 0).all()
    assert predictions.set_index("doc_id").lang_pred[21] == "cc"
    assert predictions[predictions.doc_id.isin([4, 5, 6])].score.nunique() == 1


def test_handles_empty_training_set_and_empty_corpus(spark, identifier):
    empty_identifier = fit_language_identifier(table(spark, LABELLED_SCHEMA, []))
    predictions = identify_languages(documents(spark, {1: "text"}), empty_identifier)
    assert_rows(predictions, [(1, "und", 0.0, None, True)])
    assert identify_languages(documents(spark, {}), identifier).isEmpty()
