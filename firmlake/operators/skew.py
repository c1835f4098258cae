"""Joins for skewed data, where one key may account for a large share of all rows.

Spark's adaptive skew join optimization does not apply when one side is an aggregate on the join
key, which is the usual case here: many partner rows against one row per company. These joins salt
the hot keys explicitly. Sampling only affects how rows are partitioned; it never changes a result.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.sources.scratch import estimated_bytes

# A key with more rows than this session setting allows is spread over several tasks.
ROWS_PER_TASK_SETTING = "spark.firmlake.skew.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

MAX_BROADCAST_ROWS = 200_000

_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 2**14
_SAMPLED_ROWS_PER_TASK = 100
_STORED_BYTES_PER_ROW = 16


@dataclass(frozen=True)
class HotKeys:
    """The values of ``column`` that are too frequent for one task.

    ``spreads`` maps each hot key's hash to its number of salts, a power of two.
    """

    column: str
    spreads: Mapping[int, int]

    @classmethod
    def find(cls, df: DataFrame, column: str) -> "HotKeys":
        """Detect hot keys by sampling ``column``. Skip the scan if the table fits in one task."""
        limit = _rows_per_task(df)
        if estimated_bytes(df) <= limit * _STORED_BYTES_PER_ROW:
            return cls(column, {})
        fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / limit)
        sampled_limit = limit * fraction
        sample = df.select(column).sample(fraction, seed=0)
        counts = sample.groupBy(F.xxhash64(column)).count()
        hot_keys = counts.filter(F.col("count") > sampled_limit).orderBy(
            F.desc("count")
        )
        salt_counts = {
            key_hash: min(_MAX_SALTS, 2 ** math.ceil(math.log2(count / sampled_limit)))
            for key_hash, count in hot_keys.limit(_MAX_HOT_KEYS).collect()
        }
        return cls(column, salt_counts)

    def is_hot(self) -> Column:
        """Return whether a row has a hot key; never null."""
        return self._salts() > 1

    def join(
        self,
        skewed_df: DataFrame,
        other_df: DataFrame,
        how: str = "inner",
        extra_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Run a salted inner, left, semi or anti join with ``skewed_df`` on the left."""
        join_keys = [self.column, *extra_keys]
        if not self.spreads:
            return skewed_df.join(other_df, join_keys, how)
        return (
            self._scatter(skewed_df)
            .join(self._replicate(other_df), [*join_keys, "salt"], how)
            .drop("salt")
        )

    def left_join_to_many(
        self, other_df: DataFrame, skewed_df: DataFrame, extra_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Run a salted left join with ``skewed_df`` on the right.

        Only the salt 0 replica of a hot row in ``other_df`` may be returned unmatched, and only if
        no other replica matched. To detect this, a marker row with salt 0 is added to ``skewed_df``
        for each hot join key it contains.
        """
        join_keys = [self.column, *extra_keys]
        if not self.spreads:
            return other_df.join(skewed_df, join_keys, "left")
        markers = skewed_df.filter(self._salts() > 1).selectExpr(
            *join_keys, "0 AS salt", "false AS is_row"
        )
        salted = self._scatter(skewed_df).withColumn("is_row", F.lit(True))
        with_markers = salted.unionByName(markers.distinct(), allowMissingColumns=True)
        joined = self._replicate(other_df).join(
            with_markers, [*join_keys, "salt"], "left"
        )
        return joined.filter("coalesce(is_row, salt = 0)").drop("salt", "is_row")

    def _salts(self) -> Column:
        """Return the number of salts for a row's key, using one set lookup per power of two."""
        num_salts = F.lit(1)
        for salt_count in sorted(set(self.spreads.values())):
            hashes = ", ".join(
                f"{key}L" for key, count in self.spreads.items() if count == salt_count
            )
            has_salt_count = F.expr(f"xxhash64({self.column}) IN ({hashes})")
            num_salts = F.when(has_salt_count, salt_count).otherwise(num_salts)
        return num_salts

    def _scatter(self, df: DataFrame) -> DataFrame:
        # Hash the input partition id to spread duplicate rows. Task retries compute the same salts.
        row_hash = F.hash(F.spark_partition_id(), *df.columns)
        return df.withColumn("salt", F.pmod(row_hash, self._salts()))

    def _replicate(self, df: DataFrame) -> DataFrame:
        return df.withColumn("salt", F.explode(F.sequence(F.lit(0), self._salts() - 1)))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if ``row_count`` is small, to avoid shuffling the other side."""
    return (
        F.broadcast(df)
        if row_count <= min(MAX_BROADCAST_ROWS, _rows_per_task(df))
        else df
    )


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast through the driver.

    Spark auto-broadcasts any table of a few megabytes, and in a loop would do so every iteration.
    """
    return df.hint("merge")


def repartition_across_cores(materialized_df: DataFrame, column: str) -> DataFrame:
    """Repartition a materialized table across all cores before a step that multiplies its rows."""
    cores = materialized_df.sparkSession.sparkContext.defaultParallelism
    return materialized_df.repartition(
        max(cores, len(materialized_df.inputFiles())), column
    )


def _rows_per_task(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )


def salted_join(
    skewed_df: DataFrame, other_df: DataFrame, column: str, how: str = "inner"
) -> DataFrame:
    """Detect the hot keys in ``skewed_df`` and apply :meth:`HotKeys.join`."""
    return HotKeys.find(skewed_df, column).join(skewed_df, other_df, how)


def left_join_to_many(
    other_df: DataFrame,
    skewed_df: DataFrame,
    column: str,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Detect the hot keys in ``skewed_df`` and apply :meth:`HotKeys.left_join_to_many`."""
    skewed_df = skewed_df.filter(f"{column} IS NOT NULL")
    return HotKeys.find(skewed_df, column).left_join_to_many(
        other_df, skewed_df, extra_keys
    )
