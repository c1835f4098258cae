"""Bucketed company lookups in large tables, with a cost that scales with the micro-batch size."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.operators.skew import broadcast_if_small
from firmlake.sources.scratch import estimated_bytes, intermediate_path

MAX_BUCKETS = 4096
_BYTES_PER_BUCKET = 2**25


def _bucket(num_buckets: int) -> Column:
    return F.pmod(F.hash("cnpj"), F.lit(num_buckets))


def with_bucket(df: DataFrame) -> DataFrame:
    """Add the ``bucket`` column that :meth:`Touched.among_sorted` filters on."""
    return df.withColumn("bucket", _bucket(MAX_BUCKETS))


@dataclass(frozen=True)
class Touched:
    """A micro-batch's join ``keys``, its row count, and the buckets those keys hash to."""

    keys: DataFrame
    rows: int
    buckets: frozenset[int]

    @classmethod
    def by(cls, batch_df: DataFrame) -> "Touched":
        bucket_counts = dict(batch_df.groupBy(_bucket(MAX_BUCKETS)).count().collect())
        return cls(
            batch_df.select("cnpj"),
            sum(bucket_counts.values()),
            frozenset(bucket_counts),
        )

    def among(self, df: DataFrame) -> DataFrame:
        """Semi-join ``df`` with these keys. Small micro-batches are broadcast to avoid a shuffle."""
        return df.join(
            broadcast_if_small(self.keys.distinct(), self.rows), "cnpj", "left_semi"
        )

    def among_sorted(self, df: DataFrame) -> DataFrame:
        """Like :meth:`among`, with Parquet data skipping for a table sorted by ``bucket``."""
        buckets_sql = ", ".join(map(str, sorted(self.buckets))) or "NULL"
        return self.among(df.filter(f"bucket IN ({buckets_sql})"))


class BucketedTable:
    """A static table, written once and bucketed by ``cnpj``. ``source``'s size sets the bucket count."""

    def __init__(
        self, df: DataFrame, source: DataFrame, bucket_bytes: int = _BYTES_PER_BUCKET
    ):
        spark = df.sparkSession
        path = intermediate_path(df.sparkSession)
        estimated_buckets = estimated_bytes(source) // bucket_bytes
        self._buckets = min(MAX_BUCKETS, 2 ** estimated_buckets.bit_length())
        bucketed_df = df.withColumn("bucket", _bucket(self._buckets))
        bucketed_df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
            path
        )
        self._stored = spark.read.schema(bucketed_df.schema).parquet(path)

    def rows_of(self, batch_keys: Touched) -> DataFrame:
        """Return the rows matching ``batch_keys``, pruning the partitions of all other buckets."""
        buckets = {bucket % self._buckets for bucket in batch_keys.buckets}
        return batch_keys.among(
            self._stored.filter(F.col("bucket").isin(buckets)).drop("bucket")
        )
