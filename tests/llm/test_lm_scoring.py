import math
import zlib
from itertools import product

import numpy as np
import pytest

from firmlake.llm.lm_scoring import score_documents
from firmlake.llm.pitman_yor import PitmanYorConfig, fit_pitman_yor
from firmlake.llm.queries import language_model_scores
from firmlake.llm.seating import MAX_EXACT_CUSTOMERS, log_stirling, sample_tables
from tests.llm.brute_force import unigram_scores
from tests.llm.corpora import (
    documents,
    edge_case_texts,
    prose,
    read_sample_table,
    with_clashing_columns_and_null_row,
)
from tests.support.compare import assert_rows, stage_totals

ONE_SWEEP = PitmanYorConfig(burn_in=0, samples=1)


def seating_arrangements(num_customers):
    """Return the table sizes of every Chinese restaurant process seating of distinct customers."""
    if not num_customers:
        return [[]]
    previous_seatings = seating_arrangements(num_customers - 1)
    existing_table_seatings = [
        [*s[:i], s[i] + 1, *s[i + 1 :]]
        for s in previous_seatings
        for i in range(len(s))
    ]
    return existing_table_seatings + [[*sizes, 1] for sizes in previous_seatings]


def test_sampled_table_counts_match_enumerated_distribution():
    weights = np.zeros(7)
    for sizes in seating_arrangements(6):
        seating_weight = math.prod(
            occupancy - 0.7 for size in sizes for occupancy in range(1, size)
        )
        weights[len(sizes)] += 0.8 ** len(sizes) * seating_weight
    samples = sample_tables(
        np.full(10**5, 6), np.full(10**5, 0.8), 0.7, np.random.default_rng(0)
    )
    assert np.bincount(samples) / len(samples) == pytest.approx(
        weights / weights.sum(), abs=0.006
    )


@pytest.mark.parametrize("discount", [0.5, 0.85])
@pytest.mark.parametrize("pull", [0.01, 3, 100, 500, 1e5])
def test_approximate_sampler_matches_exact_sampler_at_cutoff(discount, pull):
    customer_counts = np.repeat([MAX_EXACT_CUSTOMERS, MAX_EXACT_CUSTOMERS + 1], 2000)
    samples = sample_tables(
        customer_counts, np.full(4000, pull), discount, np.random.default_rng(0)
    )
    assert samples[2000:].mean() == pytest.approx(samples[:2000].mean(), rel=0.04)
    assert np.isfinite(log_stirling(discount)[-1, 1:]).all()


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_text(
    spark, sample_corpus
):
    texts = read_sample_table(sample_corpus).set_index("doc_id").text.to_dict()
    training_texts = {
        i: text for i, text in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2
    }
    expected = unigram_scores(training_texts.values(), texts)
    num_training_tokens = sum(expected[doc_id][0] for doc_id in training_texts)
    scored = language_model_scores(spark, sample_corpus).toArrow()
    assert_rows(
        scored.drop_columns(["score", "perplexity"]),
        [
            (i, i not in training_texts, *stats[:2], num_training_tokens, stats[2])
            for i, stats in expected.items()
        ],
    )
    held_out = scored.to_pandas().query("held_out")
    assert (held_out.score > held_out.base_score).mean() > 0.9


def test_scores_match_predictive_distribution_for_deterministic_seating(spark):
    config = PitmanYorConfig(0.5, 2.0, 0.25, 1.0, burn_in=0, samples=2)
    model = fit_pitman_yor(documents(spark, {1: "a b c"}), config)
    oov_prob = (1 + 0.25 * 4) / 5 / 5
    unigram_prob = 0.75 / 5 + oov_prob
    backoff = 2.5 / 3
    bigram_prob = 0.5 / 3 + backoff * unigram_prob
    expected = {
        "A b c": bigram_prob**4,
        "b a": (backoff * unigram_prob) ** 3,
        "z": backoff * oov_prob * unigram_prob,
    }
    scored = score_documents(documents(spark, enumerate(expected)), model).orderBy(
        "doc_id"
    )
    assert [10**row.score for row in scored.collect()] == pytest.approx(
        [*expected.values()], 1e-5
    )


def test_probabilities_of_all_texts_sum_to_one(spark):
    # Mix frequent and rare bigrams to exercise both the broadcast and the sharded weights.
    texts = ["a"] * 1500 + ["a b"] * 40 + [""] * 90 + ["b"] * 9 + ["b a"] * 3
    config = PitmanYorConfig(0.3, 0.5, burn_in=1, samples=2)
    model = fit_pitman_yor(documents(spark, enumerate(texts)), config, cell_bytes=500)
    all_texts = [
        " ".join(words) for size in range(7) for words in product("ab?", repeat=size)
    ]
    scored = score_documents(documents(spark, enumerate(all_texts)), model).toPandas()
    assert (10**scored.score).sum() == pytest.approx(1, abs=1e-4)


def test_handles_edge_case_and_duplicate_rows(spark):
    rows = [*edge_case_texts().items(), (4, prose(1))]
    docs = with_clashing_columns_and_null_row(documents(spark, rows))
    scored = score_documents(docs, fit_pitman_yor(docs, ONE_SWEEP)).toArrow()
    expected = unigram_scores([text for _, text in rows], edge_case_texts())
    expected[4] = [2 * value for value in expected[4]]
    assert_rows(
        scored.select(range(4)),
        [(doc_id, *stats) for doc_id, stats in expected.items()],
    )
    assert all(-math.inf < score < 0 for score in scored["score"].to_pylist())


def test_handles_null_texts_and_duplicate_ids_across_cells_and_sweeps(spark):
    rows = [
        (1, prose(1)),
        (1, prose(1)),
        (1, prose(2)),
        (2, None),
        (3, ""),
        (4, "a a a b " * 9),
    ]
    docs = documents(spark, [*rows, (None, prose(3))])
    model = fit_pitman_yor(docs, PitmanYorConfig(burn_in=1, samples=2), cell_bytes=150)
    scores = dict(score_documents(docs, model).select("doc_id", "score").collect())
    expected_for_seed = {1: -297.7772988, 2: -1.4460942, 3: -1.4460942, 4: -26.0860728}
    assert scores == pytest.approx(expected_for_seed, rel=1e-6)


def test_extra_sweep_does_not_reshuffle_bigrams_or_words(spark):
    docs = documents(spark, {n: prose(n, 2000) for n in range(100)}).coalesce(1)

    def measure_shuffle_bytes(config):
        return stage_totals(
            spark, lambda: fit_pitman_yor(docs, config), "shuffleWriteBytes"
        )

    assert measure_shuffle_bytes(
        PitmanYorConfig(burn_in=1, samples=1)
    ) < 1.2 * measure_shuffle_bytes(ONE_SWEEP)


def test_handles_empty_corpus(spark):
    model = fit_pitman_yor(documents(spark, {}), ONE_SWEEP)
    assert score_documents(documents(spark, {}), model).isEmpty()
    assert_rows(
        score_documents(documents(spark, {1: "a b"}), model), [(1, 3, 0, 0.0, 0.0, 1.0)]
    )
