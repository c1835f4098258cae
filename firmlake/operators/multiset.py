"""Multiset operations that represent tables with duplicates as distinct rows with counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def occurrences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences per side as ``left_rows`` and ``right_rows``.

    Both tables must have the same columns. Nulls compare as equal.
    """
    combined = left.withColumn("is_left", F.lit(True)).unionByName(
        right.withColumn("is_left", F.lit(False))
    )
    return combined.groupBy(left.columns).agg(
        F.expr("count_if(is_left) AS left_rows"),
        F.expr("count_if(NOT is_left) AS right_rows"),
    )


def repeat_rows(df: DataFrame, count_column: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, then drop that column.

    Counts above ``chunk`` are first split into chunks and repartitioned across tasks.
    """
    count = F.col(count_column)
    chunk_starts = F.explode(F.sequence(F.lit(0), count - 1, F.lit(chunk)))
    chunks = (
        df.filter(count > chunk)
        .withColumn("chunk_start", chunk_starts)
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "chunk_start", count_column
        )
        .withColumn(count_column, F.least(count - F.col("chunk_start"), F.lit(chunk)))
        .drop("chunk_start")
    )
    bounded = df.filter(count.between(1, chunk)).unionByName(chunks)
    return bounded.withColumn(
        count_column, F.explode(F.sequence(F.lit(1), count))
    ).drop(count_column)
