"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from firmlake.operators import spelling
from firmlake.operators.multiset import repeat_rows
from firmlake.operators.pairs import pairs_sharing_a_key, find_cooccurring_pairs
from firmlake.operators.ranking import running_total, with_band_offsets
from firmlake.operators.skew import (
    ROWS_PER_TASK_SETTING,
    HotKeys,
    left_join_to_many,
    salted_join,
)
from firmlake.operators.spelling import find_similar_pairs
from tests.support.build import settings, table
from tests.support.compare import assert_rows


@pytest.fixture
def lopsided(spark):
    keys = ["hot"] * 40 + [None] * 20 + ["unmatched"] * 10 + ["cold", "stray"]
    skewed_df = table(
        spark, "key STRING, n INT", [(key, n % 7) for n, key in enumerate(keys)]
    )
    lookup_df = table(
        spark, "key STRING, m INT", [("hot", 1), ("cold", 2), (None, 3), ("unused", 4)]
    )
    return skewed_df, lookup_df


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(lopsided, how):
    skewed_df, lookup_df = lopsided
    assert sorted(HotKeys.find(skewed_df, "key").spreads.values()) == [2, 4, 8]
    assert_rows(
        salted_join(skewed_df, lookup_df, "key", how),
        skewed_df.join(lookup_df, "key", how),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_left_join_with_salted_right_side_matches_unsalted_join(lopsided):
    skewed_df, lookup_df = lopsided
    assert_rows(
        left_join_to_many(lookup_df, skewed_df, "key"),
        lookup_df.join(skewed_df, "key", "left"),
    )
    lookup_df = lookup_df.withColumn("n", F.explode(F.lit([1, 99])))
    assert_rows(
        left_join_to_many(lookup_df, skewed_df, "key", ["n"]),
        lookup_df.join(skewed_df, ["key", "n"], "left"),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_duplicate_rows_of_hot_key_are_distributed_across_tasks(spark):
    skewed_df = spark.range(0, 300_000, 1, 32).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    with settings(
        spark, {ROWS_PER_TASK_SETTING: "2000", "spark.sql.shuffle.partitions": "32"}
    ):
        joined_df = salted_join(
            skewed_df, skewed_df.groupBy("key").agg(F.count("*").alias("n")), "key"
        )
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("n"))
            .collect()
        )
    assert sum(row[1] for row in partition_stats) == 300_000
    assert max(row[1] for row in partition_stats) < 30_000


def test_repeats_rows_across_chunk_boundaries(spark):
    repeat_counts = {"none": 0, "one": 1, "full": 4, "over": 5, "many": 12}
    repeated_df = repeat_rows(
        table(spark, "name STRING, n BIGINT", repeat_counts.items()), "n", chunk=4
    )
    assert_rows(repeated_df, [(name,) for name in Counter(repeat_counts).elements()])


def test_running_totals_accumulate_across_bands(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "b", None]), value, rng.randrange(1, 5))
        for value in range(200)
    ]
    totals, expected = Counter(), []
    for group, value, weight in rows:
        totals[group] += weight
        expected.append((value, totals[group]))
    df = table(spark, "g STRING, value INT, weight INT", rng.sample(rows, len(rows)))
    banded_df = with_band_offsets(df, ["g"], F.expr("value DIV 16"), "weight")
    assert_rows(banded_df.select("value", running_total(["value"], "weight")), expected)


def test_tiling_emits_each_pair_once(spark):
    df = table(
        spark, "key INT, key_size INT, item INT", [(0, 7_000, n) for n in range(40)]
    )
    assert_rows(pairs_sharing_a_key(df), combinations(range(40), 2))


@pytest.mark.parametrize("groups", [3, 12, 40])
def test_finds_pairs_sharing_at_least_two_groups(spark, groups):
    rng = random.Random(groups)
    rows = {
        (rng.randrange(50), min(rng.choices(range(groups), k=2))) for _ in range(200)
    }
    groups_by_item = defaultdict(set)
    for item, group in rows:
        groups_by_item[item].add(group)
    overlap_counts = [
        (a, b, len(groups_by_item[a] & groups_by_item[b]))
        for a, b in combinations(sorted(groups_by_item), 2)
    ]
    pairs_df = find_cooccurring_pairs(table(spark, "item INT, `group` INT", rows))
    assert_rows(pairs_df, [pair for pair in overlap_counts if pair[2] > 1])


def test_large_group_does_not_cause_pair_explosion(spark):
    """Enumerating all pairs in the large group would produce twenty billion rows."""
    df = spark.range(200_000).selectExpr(
        "id AS item", "explode(array(-1, id DIV 2)) AS group"
    )
    pair_counts_df = (
        find_cooccurring_pairs(df).groupBy(F.expr("b - a"), "shared").count()
    )
    assert_rows(pair_counts_df, [(1, 2, 100_000)])


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize(
    ("small_block", "crowd"),
    [(1_000, 1_000), (0, 1_000), (0, 12), (0, 0)],
    ids=["directly", "one cut", "crowds cut again", "everything cut again"],
)
def test_finds_all_pairs_within_max_edit_distance(spark, small_block, crowd):
    rng = random.Random(2)
    alphabet = "ABCDEÉ \U0001f600"

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", rng.choice(alphabet)])
            text = text[:pos] + inserted + text[pos + rng.randrange(2) :]
        return text

    originals = {
        length: "".join(rng.choices(alphabet, k=length)) for length in range(24)
    }
    blocks = {
        n: sorted({add_typos(text) for _ in range(60)}) for n, text in originals.items()
    }
    rows = [(block, text, text) for block, texts in blocks.items() for text in texts]
    expected = [
        (block, a, b, distance)
        for block, texts in blocks.items()
        for a, b in combinations(texts, 2)
        if (distance := edit_distance(a, b)) <= 2
    ]
    texts_df = table(spark, "block INT, item STRING, text STRING", rows)
    assert_rows(find_similar_pairs(texts_df, small_block, crowd), expected)


def test_long_common_prefix_does_not_cause_pair_explosion(spark):
    """Enumerating all pairs that share the prefix signature would produce fifty million rows."""
    suffix_expr = "left(md5(string(id DIV 2)), 12) || IF(id % 2 = 0, 'X', 'Y')"
    texts_df = spark.range(10_000).selectExpr(
        "0 AS block",
        "id AS item",
        f"'MARIA APARECIDA DA SILVA ' || {suffix_expr} AS text",
    )
    pair_counts_df = (
        find_similar_pairs(texts_df).groupBy(F.expr("b - a"), "edit_distance").count()
    )
    assert_rows(pair_counts_df, [(1, 1, 5_000)])


def test_candidate_count_is_bounded_when_texts_differ_only_in_short_suffix(spark):
    text_expr = "repeat('MARIA APARECI', 4) || left(md5(string(id)), 8) AS text"
    texts_df = spark.range(10_000).selectExpr(
        "0 AS block", "id AS row_id", text_expr, "true AS may_be_shorter"
    )
    assert spelling._find_candidate_id_pairs(texts_df, crowd=256).count() < 30_000
