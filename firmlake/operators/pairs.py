"""Find item pairs that co-occur in multiple groups without enumerating a large group's pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.skew import salted_join
from firmlake.sources.scratch import materialize

_ITEMS_PER_TILE = 200
_MAX_TILES = 1_000


def tiled_join(left: DataFrame, right: DataFrame, item_column: str) -> DataFrame:
    """Inner join on ``key``, splitting a hot key's output into tiles spread across tasks.

    Both sides need ``key_size``, the key's row count on the left. Left rows are hashed into tiles
    by ``item_column``, and right rows are replicated to every tile. Keys must be selective: use
    this as the last step of candidate filtering, not to generate all pairs of a group.
    """
    num_tiles_expr = f"int(least({_MAX_TILES}, ceil(key_size / {_ITEMS_PER_TILE})))"
    salted = left.withColumn(
        "tile", F.expr(f"pmod(hash({item_column}), {num_tiles_expr})")
    )
    replicated = right.withColumn(
        "tile", F.expr(f"explode(sequence(0, {num_tiles_expr} - 1))")
    )

    # Tiles have small input but large output, so prevent partition coalescing and broadcast joins.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = salted.drop("key_size").repartition(num_partitions, "key", "tile")
    replicated = replicated.drop("key_size").repartition(num_partitions, "key", "tile")
    return salted.hint("merge").join(replicated, ["key", "tile"]).drop("tile")


def pairs_sharing_a_key(df: DataFrame) -> DataFrame:
    """Generate candidate item pairs ``a`` < ``b``, once per shared ``key``, by tiled self-join."""
    left, right = (df.selectExpr("key", "key_size", f"item AS {side}") for side in "ab")
    return tiled_join(left, right, "a").filter("a < b").select("a", "b")


def find_cooccurring_pairs(memberships: DataFrame) -> DataFrame:
    """Find item pairs ``a`` < ``b`` that share at least two groups, with the count as ``shared``.

    ``memberships`` must have distinct (``item``, ``group``) rows and is ideally materialized.

    Uses prefix filtering with groups ordered by size. If two items share two groups, the smaller
    one cannot be the largest group of either item. Each item's largest group can therefore be
    excluded from candidate generation, so a group with a third of all rows yields no candidates.
    The result is still exact: the only shared group that can be missed is the smaller of the two
    items' largest groups, and that single membership is looked up afterwards.
    """
    group_sizes = (
        memberships.groupBy("group").agg(F.count("*").alias("size")).filter("size > 1")
    )
    keyed_items = materialize(
        salted_join(memberships, group_sizes, "group").selectExpr(
            "item", "struct(size, group) AS key"
        )
    )
    largest_groups = keyed_items.groupBy("item").agg(
        F.max("key").alias("largest"), F.count("*").alias("groups")
    )
    prefixes = salted_join(
        keyed_items, largest_groups.filter("groups > 1"), "item"
    ).filter("key != largest")
    candidates = pairs_sharing_a_key(
        prefixes.selectExpr(
            "key", "key.size AS key_size", "struct(item, largest) AS item"
        )
    )
    partial_counts = (
        candidates.groupBy("a", "b")
        .count()
        .selectExpr(
            "a.item AS a",
            "b.item AS b",
            "count",
            "least(a.largest, b.largest) AS key",
            "IF(a.largest < b.largest, b.item, a.item) AS item",
        )
    )
    return (
        partial_counts.join(
            keyed_items.withColumn("missed", F.lit(1)), ["item", "key"], "left"
        )
        .selectExpr("a", "b", "count + coalesce(missed, 0) AS shared")
        .filter("shared > 1")
    )
