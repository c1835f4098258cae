import random

import pytest
from pyspark.sql import functions as F

from firmlake.llm.links import search_in_tiles
from firmlake.llm.queries import simhash_near_duplicates
from firmlake.llm.simhash import _MultiIndex, drop_near_duplicates, find_near_duplicates
from tests.llm.brute_force import connected_components, hamming_components, simhash
from tests.llm.corpora import (
    documents,
    edge_case_texts,
    prose,
    read_sample_table,
    with_clashing_columns_and_null_row,
)
from tests.support.build import table
from tests.support.compare import assert_rows, rows_of


def to_signed_int64(fingerprint):
    return (fingerprint + 2**63) % 2**64 - 2**63


def test_report_matches_brute_force(spark, sample_corpus):
    docs = read_sample_table(sample_corpus)
    fingerprints = dict(zip(docs.doc_id, map(simhash, docs.text)))
    components = hamming_components(fingerprints, 4)
    assert len(set(components.values())) < len(set(fingerprints.values()))
    expected = [
        (i, f"{fingerprints[i]:016x}", components[i], i == components[i])
        for i in fingerprints
    ]
    assert_rows(simhash_near_duplicates(spark, sample_corpus), expected)


def test_edge_case_and_duplicate_rows(spark):
    rows = [*edge_case_texts().items(), (4, prose(1))]
    fingerprints = {doc_id: simhash(text) for doc_id, text in rows}
    components = hamming_components(fingerprints, 4)
    result_df = find_near_duplicates(
        with_clashing_columns_and_null_row(documents(spark, rows))
    )
    assert_rows(
        result_df,
        [
            (i, to_signed_int64(fingerprints[i]), components[i], i == components[i])
            for i, _ in rows
        ],
    )


@pytest.mark.parametrize(
    "distance, segments, shard_bits", [(4, 2, 3), (5, 4, 2), (1, 4, 1)]
)
def test_index_preserves_connected_components_in_oversized_shards(
    spark, distance, segments, shard_bits
):
    rng, values = random.Random(distance), set()
    base_value = rng.getrandbits(64)
    for pair in range(200):
        value = (
            rng.getrandbits(64) if pair % 3 else base_value ^ rng.getrandbits(32) << 32
        )
        flipped_bits = rng.sample(range(64), distance + pair % 2)
        values |= {value, value ^ sum(1 << bit for bit in flipped_bits)}
    fingerprints = dict(enumerate(sorted(values)))
    fingerprints_df = table(
        spark,
        "node long, fingerprint long",
        [(i, to_signed_int64(fingerprints[i])) for i in fingerprints],
    )

    index = _MultiIndex(distance, segments, shard_bits)
    links_df = search_in_tiles(
        index.entries(fingerprints_df), index.search, "node long, root long", 80
    )
    assert connected_components(fingerprints, rows_of(links_df)) == hamming_components(
        fingerprints, distance
    )


def test_keeps_one_document_per_near_duplicate_group(spark):
    text = prose(1, words=3000)
    docs = documents(
        spark, [(3, text), (2, f"{text} more"), (2, f"{text} more"), (9, prose(2))]
    )
    deduplicated_df = drop_near_duplicates(docs.withColumn("kept", F.lit("own")))
    assert_rows(deduplicated_df.drop("text"), [(2, "own"), (9, "own")])


def test_id_with_multiple_texts_keeps_non_duplicates(spark):
    unique_rows = [
        (0, prose(0)),
        (1, prose(1, language="cc")),
        (1, prose(2)),
        (2, None),
    ]
    assert_rows(
        drop_near_duplicates(
            documents(spark, [(1, prose(0)), (2, prose(2)), *unique_rows])
        ),
        unique_rows,
    )


def test_empty_corpus(spark):
    assert find_near_duplicates(documents(spark, {})).isEmpty()
