"""Approximate statistics from fixed-size sketches, which avoid shuffling the input rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType

from firmlake.functions.fields import finite_or_null
from firmlake.schemas import PARTNER_KEY_COLUMNS, layout
from firmlake.sources.register import read_table
from firmlake.sources.scratch import truncate_lineage, scratch_path
from firmlake.sources.tables import PartitionedTable

PARTNER_SKETCHES_SCHEMA = layout(
    batch_id=StringType(), partner_rows=LongType(), sketch=BinaryType()
)

# 2**14 registers: 16 KB per version and a standard error of 0.8%.
_SKETCH_PRECISION = 14


def sketch_partners(versions: DataFrame) -> DataFrame:
    """Compute each version's exact row count and a HyperLogLog sketch of its distinct partners."""
    is_identified = F.expr("documento_socio IS NOT NULL AND nome_socio IS NOT NULL")
    partner_hash = F.when(is_identified, F.xxhash64(*PARTNER_KEY_COLUMNS))
    return versions.groupBy("batch_id").agg(
        F.count("*").alias("partner_rows"),
        F.hll_sketch_agg(partner_hash, _SKETCH_PRECISION).alias("sketch"),
    )


def estimate_distinct_partners(sketches: DataFrame) -> DataFrame:
    """Estimate per-version and cumulative distinct partner counts from one sketch per version."""
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("batch_id"))
    return sketches.select(
        "batch_id",
        "partner_rows",
        F.hll_sketch_estimate("sketch").alias("partners_estimate"),
        F.hll_sketch_estimate(cumulative_sketch).alias("cumulative_estimate"),
    )


def estimate_capital_quantiles(
    companies: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate capital percentiles per legal form, as observed values within ``rank_error``."""
    fractions = [pct / 100 for pct in percentiles]
    estimates = F.percentile_approx("capital_social", fractions, int(1 / rank_error))
    exploded_estimates = F.inline(F.arrays_zip("percent_point", "capital_estimate"))
    return (
        companies.filter(finite_or_null(F.col("capital_social")).isNotNull())
        .groupBy("natureza_juridica")
        .agg(F.count("*").alias("row_count"), estimates.alias("capital_estimate"))
        .withColumn("percent_point", F.lit(list(percentiles)))
        .select("natureza_juridica", "row_count", exploded_estimates)
        .select("natureza_juridica", "percent_point", "row_count", "capital_estimate")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], support: float = 0.002
) -> DataFrame:
    """Find non-null values of string columns whose relative frequency is at least ``support``.

    The first pass keeps ``2 / support`` counters per column, which guarantees no false negatives.
    The second pass counts only those candidates exactly, so neither pass shuffles the full table.
    """
    frequent_items = df.freqItems(list(columns), support / 2).toDF(*columns)
    candidates = frequent_items.unpivot(
        [], list(columns), "column_name", "values"
    ).selectExpr("column_name", "explode(values) AS value", "true AS is_candidate")
    # Safe to broadcast: the number of counters bounds the candidates, regardless of table size.
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .join(
            F.broadcast(truncate_lineage(candidates)), ["column_name", "value"], "left"
        )
        .groupBy("column_name", F.expr("IF(is_candidate, value, NULL) AS key_value"))
        .agg(F.count("*").alias("rows_estimate"))
        .withColumn(
            "total_rows", F.sum("rows_estimate").over(Window.partitionBy("column_name"))
        )
        .filter(f"key_value IS NOT NULL AND rows_estimate >= total_rows * {support}")
    )


def approx_distinct_partners(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store one sketch per partner version and estimate the distinct partners from them."""
    root = root or scratch_path(spark, "sketches")
    table = PartitionedTable(spark, root, PARTNER_SKETCHES_SCHEMA, ["batch_id"])
    table.replace_partitions(
        sketch_partners(read_table(spark, data_dir, "socio_versions"))
    )
    return estimate_distinct_partners(table.read())


def approx_capital_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate share capital quantiles for each legal form."""
    return estimate_capital_quantiles(read_table(spark, data_dir, "empresas"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent company ids and document numbers in the partner table."""
    return find_heavy_hitters(
        read_table(spark, data_dir, "socios"), ["cnpj", "documento_socio"]
    )
