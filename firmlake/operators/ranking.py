"""Exact ranks and running totals for groups that are too large for one task.

A window function sorts each group in a single task. Here the caller splits the sort order into
*bands* (range buckets) using an expression that is non-decreasing in that order. Only the band
totals go through a per-group window; the rows themselves are sorted within each band.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_band_offsets(
    df: DataFrame, group_columns: Sequence[str], band: Column, weight: str = "1"
) -> DataFrame:
    """Add ``band`` (one value per group and band), ``before_band`` and ``group_total``.

    ``before_band`` sums the SQL expression ``weight`` over the group's preceding bands, and
    ``group_total`` sums it over the whole group.
    """
    banded = df.withColumn("band", F.struct(*group_columns, band.alias("place")))
    band_totals = banded.groupBy("band").agg(F.expr(f"sum({weight}) AS band_total"))
    group_window = Window.partitionBy(*[f"band.{column}" for column in group_columns])
    cumulative_sum = F.sum("band_total").over(group_window.orderBy("band.place"))
    offsets = band_totals.select(
        "band",
        (cumulative_sum - F.col("band_total")).alias("before_band"),
        F.sum("band_total").over(group_window).alias("group_total"),
    )
    return banded.join(offsets, "band")


def running_total(order: Sequence[Column | str], weight: str = "1") -> Column:
    """Return the cumulative sum of ``weight`` within each group, including the current row.

    Apply :func:`with_band_offsets` first. With the default weight this is the row's 1-based rank.
    """
    band_window = (
        Window.partitionBy("band")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.col("before_band") + F.expr(f"sum({weight})").over(band_window)
