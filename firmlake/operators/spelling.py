"""An exact similarity join for strings within an edit distance of two.

Split the shorter string into five segments. Two edits affect at most two of them, so the other
three appear unchanged in the longer string, at one of a few known offsets. Joining on these
*signatures* finds every similar pair with few extra comparisons. When many strings share a
signature, such as those starting with 'MARIA APARECIDA DA', they are not compared pairwise: the
shared parts are stripped and the remainder is split recursively until no oversized bucket remains.
Based on Li, Deng, Wang and Feng, "Pass-Join" (2011).
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.pairs import tiled_join
from firmlake.operators.skew import HotKeys, salted_join, repartition_across_cores
from firmlake.sources.scratch import materialize

MAX_EDITS = 2

_SEGMENTS = 5


def find_similar_pairs(
    texts: DataFrame, small_block_size: int = 256, crowd: int = 256
) -> DataFrame:
    """Return ``block``, items ``a`` < ``b`` and ``edit_distance`` for similar pairs in each block.

    ``texts`` has one row per ``block`` and ``item``, with its ``text``. Edits are insertions,
    deletions and substitutions of single code points.

    The two thresholds affect performance only. Blocks of up to ``small_block_size`` strings are
    compared pairwise, which shuffles each string once instead of dozens of signatures. Buckets of
    more than ``crowd`` strings with the same signature are split again.
    """
    with_ids = texts.dropna(subset="block").withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    df = materialize(with_ids, compression="zstd")
    block_sizes = df.groupBy("block").count()
    large_blocks = materialize(
        block_sizes.filter(f"count > {small_block_size}").select("block")
    )
    hot_keys = HotKeys.find(df, "block")
    small_block_df = hot_keys.join(df, large_blocks, "left_anti")
    candidates = (
        _alias_join_side(small_block_df, "a")
        .join(_alias_join_side(small_block_df, "b"), "block")
        .filter("id_a < id_b")
    )
    if not large_blocks.isEmpty():
        large_block_df = materialize(hot_keys.join(df, large_blocks, "left_semi"))
        members = large_block_df.selectExpr(
            "block", "row_id", "text", "true AS may_be_shorter"
        )
        id_pairs = _find_candidate_id_pairs(members, crowd).distinct()
        candidates = candidates.unionByName(
            id_pairs.join(_alias_join_side(large_block_df, "a"), "id_a").join(
                _alias_join_side(large_block_df, "b"), ["id_b", "block"]
            )
        )
    return candidates.selectExpr(
        "block",
        "least(a, b) AS a",
        "greatest(a, b) AS b",
        f"levenshtein(text_a, text_b, {MAX_EDITS}) AS edit_distance",
    ).filter("edit_distance >= 0")


def _alias_join_side(df: DataFrame, side: str) -> DataFrame:
    return df.select("block", "row_id", "item", "text").toDF(
        "block", f"id_{side}", side, f"text_{side}"
    )


def _find_candidate_id_pairs(df: DataFrame, crowd: int) -> DataFrame:
    """Find candidate pairs of row ids by joining on signatures.

    Each string has dozens of signatures, so they are shuffled with a row id instead of the text.
    """
    signatures = _signatures(repartition_across_cores(df, "row_id"))
    shorter = signatures.filter("may_be_shorter").selectExpr(
        "key", "row_id AS id_a", "touched"
    )
    longer = signatures.selectExpr("key", "row_id AS id_b", "growth")

    def select_id_pairs(joined: DataFrame) -> DataFrame:
        return joined.filter("growth > 0 OR id_a < id_b").select("id_a", "id_b")

    def join_on_signature(indexed: DataFrame) -> DataFrame:
        # Spark's size estimates ignore generators, so it might broadcast far too many signatures.
        return select_id_pairs(indexed.hint("merge").join(longer, "key"))

    bucket_sizes = shorter.groupBy("key", "touched").agg(F.count("*").alias("key_size"))
    oversized_buckets = materialize(bucket_sizes.filter(F.col("key_size") > crowd))
    if oversized_buckets.isEmpty():
        return join_on_signature(shorter)

    # Strings differing in at most two characters all match, so only a tiled join can split the work.
    matching_buckets = oversized_buckets.filter(f"touched <= {MAX_EDITS}").drop(
        "touched"
    )
    tiled = tiled_join(
        shorter.join(matching_buckets, "key"),
        longer.join(matching_buckets, "key"),
        "id_a",
    )
    unresolved = signatures.join(
        oversized_buckets.filter(f"touched > {MAX_EDITS}"), "key", "left_semi"
    )
    remainders = unresolved.selectExpr(
        "key AS block", "row_id", "rest AS text", "may_be_shorter"
    )
    stripped = materialize(_strip_common_affixes(materialize(remainders.distinct())))
    id_pairs = join_on_signature(
        shorter.join(oversized_buckets, "key", "left_anti")
    ).union(select_id_pairs(tiled))
    return id_pairs.union(_find_candidate_id_pairs(stripped, crowd))


def _strip_common_affixes(df: DataFrame) -> DataFrame:
    """Strip each block's common prefix and suffix, which preserves edit distances."""

    def common_prefix_length(text_expr: str) -> str:
        char_matches = f"zip_with(split(min({text_expr}), ''), split(max({text_expr}), ''), (x, y) -> x <=> y)"
        first_mismatch = f"array_position(array_append({char_matches}, false), false)"
        return f"int(least({first_mismatch} - 1, min(length(text))))"

    prefix_length = common_prefix_length("text")
    suffix_length = common_prefix_length("reverse(text)")
    affix_lengths = df.groupBy("block").agg(
        F.expr(f"{prefix_length} AS head"),
        F.expr(f"least({suffix_length}, min(length(text)) - {prefix_length}) AS tail"),
    )
    stripped_text = F.expr("substring(text, head + 1, length(text) - head - tail)")
    return (
        salted_join(df, affix_lengths, "block")
        .withColumn("text", stripped_text)
        .drop("head", "tail")
    )


def _alignments() -> list[tuple[int, int, int, int]]:
    """Enumerate the edit alignments: the two edited segments and the offset after each."""
    alignments = []
    for first, second in combinations(range(_SEGMENTS), 2):
        for length_diff in range(MAX_EDITS + 1):
            single_edit_shifts = [
                shift for shift in (-1, 0, 1) if abs(length_diff - shift) <= 1
            ]
            shifts = [0] if second == first + 1 else single_edit_shifts
            alignments += [(first, second, shift, length_diff) for shift in shifts]
    return alignments


def _signatures(df: DataFrame) -> DataFrame:
    """Generate a signature ``key`` per string and alignment by hashing the unedited segments.

    ``rest`` is the text without those segments, and ``touched`` is its length in the shorter string.
    """

    def segment_offset(segment: str) -> str:
        return f"int(size * ({segment}) DIV {_SEGMENTS})"

    alignment_structs = ", ".join(f"struct{alignment}" for alignment in _alignments())
    aligned = df.selectExpr(
        "*", f"inline(array({alignment_structs})) AS (first, second, shift, growth)"
    )
    with_offsets = aligned.selectExpr("*", "length(text) - growth AS size").selectExpr(
        "*",
        f"{segment_offset('first')} AS head_end",
        f"{segment_offset('first + 1')} + shift AS middle_start",
        f"{segment_offset('second')} + shift AS middle_end",
        f"{segment_offset('second + 1')} + growth AS tail_start",
    )

    def slice_text(start: str, end: str) -> str:
        return f"substring(text, {start} + 1, {end} - {start})"

    middle = slice_text("middle_start", "middle_end")
    unedited_segments = f"left(text, head_end), {middle}, substr(text, tail_start + 1)"
    valid_df = with_offsets.filter(
        "size >= 0 AND head_end <= middle_start AND middle_end <= tail_start"
    )
    return valid_df.selectExpr(
        f"xxhash64(block, size, first, second, {unedited_segments}) AS key",
        "row_id",
        "growth",
        "may_be_shorter AND shift = 0 AND growth = 0 AS may_be_shorter",
        f"{slice_text('head_end', 'middle_start')} || {slice_text('middle_end', 'tail_start')} AS rest",
        "middle_start - head_end + tail_start - middle_end - growth AS touched",
    )
