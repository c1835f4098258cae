import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmlake.llm import suffix_dedup
from firmlake.llm.multikey_sort import multikey_argsort
from firmlake.llm.queries import repeated_passages
from firmlake.llm.suffix_dedup import remove_duplicate_spans
from tests.llm.brute_force import remove_repeated_substrings
from tests.llm.corpora import (
    documents,
    edge_case_texts,
    prose,
    read_sample_table,
    with_clashing_columns_and_null_row,
)
from tests.support.compare import assert_rows

KEYS = st.sampled_from([bytes(8), b"\xff" * 8, bytes(7) + b"a"])


def assert_matches_brute_force(result_df, rows, length):
    expected = remove_repeated_substrings(dict(rows), length)
    actual = [
        (*row[:2], [*map(tuple, row.removed)], bytes(row.kept))
        for row in result_df.collect()
    ]
    assert sorted(actual) == sorted((doc_id, *expected[doc_id]) for doc_id, _ in rows)


def make_texts_with_repeats(seed, alphabet, length):
    """Generate texts mixing noise with duplicate spans slightly shorter or longer than ``length``."""
    rng = random.Random(seed)
    source_text = "".join(rng.choices(alphabet, k=40 * length))

    def make_fragment():
        start = rng.randrange(len(source_text)) if rng.random() < 0.7 else 0
        noise = "".join(rng.choices(alphabet, k=rng.randrange(length // 2)))
        return source_text[start : start + rng.randint(length - 3, length + 9)] + noise

    doc_ids = rng.sample(range(-500, 500), 150)
    return {
        doc_id: "".join(make_fragment() for _ in range(rng.randrange(5)))
        for doc_id in doc_ids
    }


@settings(deadline=None)
@given(st.lists(st.tuples(KEYS, KEYS, KEYS)))
def test_multikey_quicksort_is_stable(rows):
    strings = [b"".join(keys) for keys in rows]
    order = multikey_argsort(np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 24))
    assert order.tolist() == sorted(range(len(strings)), key=strings.__getitem__)


def test_report_matches_brute_force(spark, sample_corpus):
    texts = read_sample_table(sample_corpus).set_index("doc_id").text.to_dict()
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(removed_spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (size, removed_spans, deduplicated) in remove_repeated_substrings(
            texts, 100
        ).items()
    ]
    assert_rows(repeated_passages(spark, sample_corpus), expected)


@pytest.mark.parametrize(
    "alphabet, length", [("abcdefgh é", 100), ("a\x00", 24), ("ab", 17)]
)
def test_finds_duplicate_spans_across_many_small_buckets(spark, alphabet, length):
    texts = make_texts_with_repeats(length, alphabet, length)
    result_df = remove_duplicate_spans(
        documents(spark, texts), length, bucket_bytes=8 * length
    )
    assert_matches_brute_force(result_df, texts.items(), length)


def test_frequent_passage_does_not_skew_buckets(spark):
    texts = {n: prose(n if n % 3 else 0, 20) for n in range(900)}
    layout = suffix_dedup._SuffixLayout(100)
    splitters = suffix_dedup._sample_splitters(documents(spark, texts), layout, 4000)
    (suffixes,) = layout.suffixes(
        np.array(list(texts)), [text.encode() for text in texts.values()]
    )
    assert np.bincount(np.searchsorted(splitters, layout.keys(suffixes))).max() < 100


def test_edge_case_and_duplicate_rows(spark):
    rows = [
        *edge_case_texts().items(),
        (4, prose(1)),
        (20, prose(9)[:100]),
        (21, prose(9)[:100]),
    ]
    assert_matches_brute_force(
        remove_duplicate_spans(
            with_clashing_columns_and_null_row(documents(spark, rows))
        ),
        rows,
        100,
    )


@pytest.mark.parametrize("rows", [[], [(1, "short")], [(1, "x" * 60), (2, "x" * 60)]])
def test_all_documents_shorter_than_min_span_length(spark, rows):
    assert_matches_brute_force(
        remove_duplicate_spans(documents(spark, rows).coalesce(1)), rows, 100
    )
