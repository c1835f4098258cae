import hashlib
import re

from firmlake.llm import exact_dedup
from firmlake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from firmlake.llm.queries import exact_duplicates
from firmlake.llm.sql import EXACT_DUPLICATES
from tests.llm.corpora import (
    documents,
    edge_case_texts,
    prose,
    with_clashing_columns_and_null_row,
)
from tests.support.build import table
from tests.support.compare import assert_rows, get_physical_plan, run_sql


def expected_groups(texts):
    normalized_texts = {
        i: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for i, text in texts.items()
    }
    for doc_id, content in normalized_texts.items():
        group = [
            other_id
            for other_id in normalized_texts
            if normalized_texts[other_id] == content
        ]
        digest = hashlib.sha256(content.encode()).hexdigest()
        yield doc_id, min(group), len(group), doc_id == min(group), digest


def skewed_texts():
    """Return texts where a third are identical and a third differ only after a long common prefix."""
    generators = [lambda n: prose(0), lambda n: f"{prose(1)} {n % 60}", prose]
    return {n - 150: generators[n % 3](n) for n in range(300)}


def test_report_matches_sql(spark, sample_corpus):
    statement = EXACT_DUPLICATES.replace(
        "documents", f"'{sample_corpus}/documents.parquet'"
    )
    assert_rows(
        exact_duplicates(spark, sample_corpus), run_sql(sample_corpus, statement)
    )


def test_handles_edge_case_rows(spark):
    result_df = find_exact_duplicates(
        with_clashing_columns_and_null_row(documents(spark, edge_case_texts()))
    )
    assert_rows(result_df, expected_groups(edge_case_texts()))


def test_merges_duplicate_groups_split_across_ranges(spark, as_on_a_cluster):
    result_df = find_exact_duplicates(
        documents(spark, skewed_texts()), range_bytes=4000
    )
    assert_rows(result_df, expected_groups(skewed_texts()))


def test_range_partitioning_balances_skew_without_python_udfs(spark):
    docs = documents(spark, skewed_texts())
    splitters = exact_dedup._sample_splitters(docs, 4000)
    runs = exact_dedup._assign_duplicate_runs(
        exact_dedup._with_range_key(docs), splitters
    )
    assert max(row["count"] for row in runs.groupBy("range").count().collect()) < 30
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(runs))
    assert get_physical_plan(runs).count("Exchange") == 1


def test_keeps_one_row_per_duplicate_group(spark):
    docs = documents(spark, [(2, "x  y"), (1, "x y"), (1, "x y"), (3, "z")])
    result_df = find_exact_duplicates(docs).drop("text_sha256")
    assert_rows(
        result_df,
        [(1, 1, 3, True), (1, 1, 3, False), (2, 1, 3, False), (3, 3, 1, True)],
    )
    deduplicated_df = drop_exact_duplicates(with_clashing_columns_and_null_row(docs))
    assert deduplicated_df.columns == with_clashing_columns_and_null_row(docs).columns
    assert_rows(deduplicated_df.select("doc_id", "text"), [(1, "x y"), (3, "z")])


def test_keeps_non_duplicate_texts_that_share_an_id(spark):
    docs = documents(
        spark, [(0, "x"), (1, "x"), (1, "y"), (1, "z"), (2, "y"), (2, None)]
    )
    assert_rows(drop_exact_duplicates(docs), [(0, "x"), (1, "y"), (1, "z"), (2, None)])


def test_deduplication_is_independent_of_input_order(spark):
    rows = [(1, "x" + " " * (1 + n % 3), f"source {n}") for n in range(9)]
    forward_df, reversed_df = (
        drop_exact_duplicates(
            table(spark, "doc_id long, text string, source string", ordered_rows)
        )
        for ordered_rows in (rows, rows[::-1])
    )
    (retained_row,) = forward_df.collect()
    assert_rows(reversed_df, [tuple(retained_row)])


def test_handles_empty_corpus(spark):
    assert find_exact_duplicates(documents(spark, {})).isEmpty()
