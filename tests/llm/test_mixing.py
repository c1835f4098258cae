import re

import numpy as np
import pytest

from firmlake.llm.mixing import MixtureConfig, mix_documents, schedule_sources
from tests.llm.corpora import with_clashing_columns_and_null_row
from tests.support.build import table
from tests.support.compare import get_physical_plan


def corpus(spark, source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return table(spark, "doc_id long, source string", enumerate(sources))


def earliest_deadline_first(quotas, num_slots):
    period = sum(quotas.values())
    served = dict.fromkeys(quotas, 0)
    for slot in range(num_slots):
        released = [
            name for name in quotas if served[name] * period // quotas[name] <= slot
        ]
        next_source = min(
            released, key=lambda s: (-(-(served[s] + 1) * period // quotas[s]), s)
        )
        served[next_source] += 1
        yield next_source


def test_schedule_is_earliest_deadline_first_with_lag_under_one_block(
    spark, as_on_a_cluster
):
    # Sorting by deadline alone would let the high-weight source run several blocks ahead.
    quotas = {"heavy": 31, **dict.fromkeys("abcdefg", 2), "h": 5}
    docs = corpus(spark, {source: 9 * quota + 2 for source, quota in quotas.items()})
    scheduled = schedule_sources(
        docs, MixtureConfig(quotas, block_documents=3, resolution=50)
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(scheduled))

    rows = scheduled.toPandas()
    assert sorted(rows.doc_id) == list(range(docs.count()))
    assert ((rows.release <= rows.slot) & (rows.slot < rows.deadline)).all()
    assert rows.groupby("slot").size().max() == 3
    mixture = rows[rows.selected].drop_duplicates("slot").sort_values("slot")
    assert list(mixture.slot) == list(range(len(mixture))) and len(mixture) >= 150
    assert list(mixture.source) == list(earliest_deadline_first(quotas, len(mixture)))
    for source, quota in quotas.items():
        target_counts = quota / 50 * np.arange(1, len(mixture) + 1)
        assert np.abs(np.cumsum(mixture.source == source) - target_counts).max() < 1


def test_temperature_downsamples_dominant_source_and_rare_source_does_not_end_mixture(
    spark,
):
    rows = schedule_sources(
        corpus(spark, {"web": 3600, None: 900, "stray": 1})
    ).toPandas()
    selected = rows[rows.selected].source.fillna("null").value_counts()
    assert (selected["null"], selected["stray"]) == (900, 1)
    assert selected["web"] == pytest.approx(1800, abs=3)


def test_tiny_source_does_not_limit_mixture_size(spark):
    # The tiny source has 0.13% of the documents, but just over 2% of the weight.
    docs = corpus(spark, {**dict.fromkeys("abc", 1000), "tiny": 4})
    assert schedule_sources(docs).where("selected").count() == 3004


def test_explicit_weights_do_not_drift(spark):
    docs = spark.range(35_000).selectExpr(
        "id AS doc_id", "IF(id % 7 = 0, 'a', 'b') AS source"
    )
    rows = (
        schedule_sources(docs, MixtureConfig({"a": 0.1, "b": 0.6}))
        .toArrow()
        .to_pandas()
    )
    mixture = rows.sort_values("slot")
    assert np.abs(np.cumsum(mixture.source == "a") - (mixture.slot + 1) / 7).max() < 1
    assert mixture.selected.all()


def test_low_weight_source_keeps_weight_and_reports_target(spark):
    source_sizes = {"web": 2000, "tiny": 2}
    scheduled = schedule_sources(
        corpus(spark, source_sizes), MixtureConfig(temperature=1.5)
    )
    tiny = scheduled.where("source = 'tiny'").first()
    assert tiny.weight == pytest.approx(1 / 101, rel=1e-4)
    assert tiny.target == pytest.approx(1 / 101)


def test_mix_documents_orders_deduplicates_and_drops_unused_sources(spark):
    docs = corpus(spark, {"a": 6, "b": 20, "unused": 4})
    docs = with_clashing_columns_and_null_row(docs.union(docs))
    mixed = mix_documents(docs, MixtureConfig({"a": 1, "b": 2, "absent": 5, None: 0}))
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert "".join(row.source for row in rows) == "bab" * 6 + "b"
    assert len({row.doc_id for row in rows}) == len(rows)


def test_duplicate_id_keeps_row_from_scheduled_source(spark):
    rows = [(1, "b"), (1, None), (1, "a"), (1, "c")]
    assert mix_documents(
        table(spark, "doc_id long, source string", rows)
    ).collect() == [(1, "a")]


def test_empty_corpus_unweighted_source_and_negative_weight(spark):
    assert schedule_sources(corpus(spark, {})).isEmpty()
    (row,) = schedule_sources(
        corpus(spark, {"a": 1}), MixtureConfig({"b": 1})
    ).collect()
    assert (row.weight, row.slot, row.selected) == (0, None, False)
    with pytest.raises(ValueError):
        MixtureConfig({"a": -1})
