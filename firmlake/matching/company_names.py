"""Fuzzy matching of company legal names to find affiliates, duplicates and look-alikes.

Prefix filter: with each name's trigrams sorted by ascending frequency, two similar names must share
a trigram near the start of both lists. Names are therefore blocked only on their rarest trigrams,
and common business terms such as 'LTDA' never generate candidates. The filter has no false
negatives (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).

Bitmap filter: names that only share a rare word still land in the same block. A bitmap of each
name's trigrams prunes nearly all of those pairs inside the join, also without false negatives
(Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins with bitwise
operations", 2020).

Each name is shuffled once per prefix trigram, as a few dozen bytes that exclude its text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.text import normalize_name, trigrams
from firmlake.matching.gram_groups import (
    MAX_SPLITS,
    HASH_SLOTS,
    to_binary_column,
    generate_candidate_pairs,
    hash_trigrams,
)
from firmlake.operators.companies import drop_null_keys
from firmlake.operators.pairs import pairs_sharing_a_key, tiled_join
from firmlake.operators.workers import Batches, in_portions, map_batches
from firmlake.sources.register import read_table
from firmlake.sources.scratch import materialize, materialize_and_release

# Longer names would saturate the standard bitmap, so they are blocked separately with a wider one.
_STANDARD_NAME_SIZE = 96
_STANDARD_BITMAP_WORDS = 2
_WIDE_BITMAP_WORDS = 16

_NAMES_PER_TILE = 400_000
_EPSILON = 1e-9


def find_similar_names(companies: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return all company pairs whose names have a trigram Jaccard similarity >= ``threshold``."""
    if not 0.5 < threshold <= 1:
        raise ValueError("threshold must be above 0.5 and at most 1")
    company_names = materialize(
        drop_null_keys(companies)
        .groupBy("cnpj")
        .agg(normalize_name(F.max("razao_social")).alias("name"))
        .filter("length(name) >= 3")
    )
    names = materialize(
        company_names.groupBy("name")
        .count()
        .withColumn("name_id", F.monotonically_increasing_id())
    )
    companies_by_name = materialize(
        company_names.join(names, "name").select("name_id", "count", "cnpj")
    )
    ranked = materialize(_rank_trigrams(names))
    candidates = materialize_and_release(_candidates(ranked, threshold))
    similar_pairs = materialize(_verify_candidates(candidates, names, threshold))

    duplicate_names = companies_by_name.filter("count > 1").toDF(
        "key", "key_size", "item"
    )
    exact_matches = pairs_sharing_a_key(duplicate_names).withColumn(
        "similarity", F.lit(1.0)
    )
    return (
        _expand_to_company_pairs(similar_pairs, companies_by_name)
        .union(exact_matches)
        .toDF("cnpj_a", "cnpj_b", "similarity")
    )


def _rank_trigrams(names: DataFrame) -> DataFrame:
    """Encode each name as sorted trigram frequency ranks (``grams``) and their low bytes (``marks``).

    Each trigram flips one bit of ``bitmap``, so the Hamming distance between two bitmaps is a lower
    bound on the number of trigrams in which the names differ.
    """
    texts = names.select(F.col("name_id").cast("long"), "name")
    ranks = names.sparkSession.sparkContext.broadcast(_compute_frequency_ranks(texts))

    def encode_names(batches: Batches) -> Batches:
        for chunk in in_portions(batches, "name"):
            row_indices, hashes = hash_trigrams(chunk["name"])
            sizes = np.bincount(row_indices)
            grams = np.sort(
                row_indices << 32 | ranks.value[hashes % HASH_SLOTS]
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "name_id": chunk["name_id"],
                    "grams": pa.ListArray.from_arrays(
                        np.append(0, np.cumsum(sizes)), grams
                    ),
                    "marks": to_binary_column(grams.astype(np.uint8), sizes),
                    "bitmap": _build_bitmaps(
                        row_indices, hashes, sizes > 0, _STANDARD_BITMAP_WORDS
                    ),
                    "wide_bitmap": _build_bitmaps(
                        row_indices,
                        hashes,
                        sizes > _STANDARD_NAME_SIZE,
                        _WIDE_BITMAP_WORDS,
                    ),
                }
            )

    schema = "name_id long, grams array<int>, marks binary, bitmap binary, wide_bitmap binary"
    return map_batches(texts, encode_names, schema)


def _compute_frequency_ranks(texts: DataFrame) -> np.ndarray:
    """Rank hash slots by ascending frequency. Collects at most ``HASH_SLOTS`` rows."""

    def count_trigrams(batches: Batches) -> Batches:
        counts = np.zeros(HASH_SLOTS, np.int64)
        for chunk in in_portions(batches, "name"):
            _, hashes = hash_trigrams(chunk["name"])
            counts += np.bincount(
                (hashes % HASH_SLOTS).astype(np.int64), minlength=HASH_SLOTS
            )
        slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": slots, "names": counts[slots]})

    partial_counts = map_batches(
        texts.select("name"), count_trigrams, "slot long, names long"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("names").alias("names")).toArrow()
    sorted_slots = totals.sort_by([("names", "ascending"), ("slot", "ascending")])[
        "slot"
    ].to_numpy()
    ranks = np.zeros(HASH_SLOTS, np.int32)
    ranks[sorted_slots] = np.arange(len(sorted_slots))
    return ranks


def _build_bitmaps(
    row_indices: np.ndarray, hashes: np.ndarray, mask: np.ndarray, words: int
) -> pa.Array:
    """Build a bitmap of ``words`` 64-bit words per name in ``mask``; others get an empty value."""
    bitmap_indices = (np.cumsum(mask) - 1)[row_indices[mask[row_indices]]]
    bits = (hashes[mask[row_indices]] // HASH_SLOTS % (64 * words)).astype(np.int64)
    bitmaps = np.zeros(mask.sum() * words, np.int64)
    np.bitwise_xor.at(bitmaps, bitmap_indices * words + (bits >> 6), 1 << (bits & 63))
    return to_binary_column(bitmaps, mask * words)


def _explode_blocking_keys(ranked: DataFrame, threshold: float) -> DataFrame:
    """Explode each name into one row per prefix trigram, which becomes its blocking ``key``.

    The smaller name of a pair determines whether it is compared in a standard block or a long-name
    block (negative keys). Long names can skip too many trigrams for their blocks to be split.
    """

    def max_skips_expr(min_overlap: float) -> str:
        return f"size - int(ceil({min_overlap}D * size - {_EPSILON}))"

    def explode_prefix(names: DataFrame, is_smaller: str, *columns: str) -> DataFrame:
        return names.selectExpr(
            "*",
            f"IF({is_smaller}, {max_skips_expr(2 * threshold / (1 + threshold))}, -1) AS spare_a",
            f"{max_skips_expr(threshold)} AS spare_b",
            f"posexplode(slice(grams, 1, {max_skips_expr(threshold)} + 1)) AS (skipped, gram)",
        ).selectExpr("name_id", "size", "skipped", "spare_a", "spare_b", *columns)

    with_size = ranked.withColumn("size", F.size("grams"))
    standard_keys = explode_prefix(
        with_size.filter(f"floor({threshold}D * size) <= {_STANDARD_NAME_SIZE}"),
        f"size <= {_STANDARD_NAME_SIZE}",
        "gram AS key",
        "bitmap",
        f"substring(marks, skipped + 2, spare_b - skipped + {MAX_SPLITS}) AS following",
    )
    long_name_keys = explode_prefix(
        with_size.filter(f"size > {_STANDARD_NAME_SIZE}"),
        "true",
        "-1 - gram",
        "wide_bitmap",
        "X''",
    )
    return standard_keys.union(long_name_keys)


def _candidates(ranked: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct name ID pairs (``a``, ``b``) that pass all filters.

    A skewed key with too many names for one task is salted into buckets (``shares``). Each tile
    takes the smaller name of a pair from one bucket and the larger from the same or another bucket.
    """

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from generate_candidate_pairs(pa.Table.from_batches(batches), threshold)

    keyed_names = _explode_blocking_keys(ranked, threshold)
    bucket_counts = keyed_names.groupBy("key").agg(
        F.expr(f"int(ceil(count(*) / {_NAMES_PER_TILE})) AS shares")
    )
    salted = (
        keyed_names.join(F.broadcast(bucket_counts.filter("shares > 1")), "key", "left")
        .fillna({"shares": 1})
        .selectExpr("*", "explode(sequence(0, 2 * shares - 2)) AS copy")
        .withColumn("own", F.expr("pmod(hash(name_id), shares)"))
        .filter("copy < shares OR skipped <= spare_a")
    )
    tiled = salted.withColumns(
        {
            "share_a": F.expr("IF(copy < shares, (own + copy) % shares, own)"),
            "share_b": F.expr("IF(copy < shares, own, (own + copy + 1) % shares)"),
            "spare_a": F.expr("IF(copy = 0 OR copy >= shares, spare_a, -1)"),
            "spare_b": F.expr("IF(copy < shares, spare_b, -1)"),
        }
    )
    tile_id = F.expr("shiftleft(bigint(key), 32) + share_a * shares + share_b AS tile")
    tiles = tiled.select(tile_id, *keyed_names.drop("key").columns).groupBy("tile")
    return tiles.applyInArrow(search_tile, "a long, b long").distinct()


def _verify_candidates(
    candidates: DataFrame, names: DataFrame, threshold: float
) -> DataFrame:
    """Compute the exact ``similarity`` of each candidate pair and keep those at or above ``threshold``.

    ``common`` is the name used by more companies, and ``rare`` is the other one.
    """
    struct_a, struct_b = (
        f"struct(count_{side} AS count, {side} AS name_id)" for side in "ab"
    )
    names = names.select("name_id", "count", "name")
    grams = F.struct(
        *(trigrams(F.col(f"name_{side}")).alias(f"grams_{side}") for side in "ab")
    )
    return (
        candidates.join(names.toDF("a", "count_a", "name_a"), "a")
        .join(names.toDF("b", "count_b", "name_b"), "b")
        # Generators block predicate pushdown, so each pair is tokenized and intersected only once.
        .select("*", F.inline(F.array(grams)))
        .selectExpr(
            f"greatest({struct_a}, {struct_b}) AS common",
            f"least({struct_a}, {struct_b}) AS rare",
            "size(grams_a) + size(grams_b) AS total",
            "explode(array(size(array_intersect(grams_a, grams_b)))) AS shared",
        )
        .selectExpr("common", "rare", "shared / (total - shared) AS similarity")
        .filter(F.col("similarity") >= threshold)
    )


def _expand_to_company_pairs(
    similar_pairs: DataFrame, companies_by_name: DataFrame
) -> DataFrame:
    """Expand each name pair into the cross product of the companies with those names."""

    def get_companies(side: str) -> DataFrame:
        pairs = similar_pairs.selectExpr(
            "struct(common, rare) AS key",
            "common.count AS key_size",
            f"{side}.name_id",
            "similarity",
        )
        companies = companies_by_name.selectExpr("name_id", f"cnpj AS {side}")
        return pairs.join(companies, "name_id").drop("name_id")

    joined = tiled_join(
        get_companies("common"), get_companies("rare").drop("similarity"), "common"
    )
    return joined.selectExpr(
        "least(common, rare)", "greatest(common, rare)", "similarity"
    )


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company pairs whose names have a trigram similarity of at least 0.8."""
    return find_similar_names(read_table(spark, data_dir, "empresas"))
