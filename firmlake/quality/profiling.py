"""Column profiling and distribution drift between consecutive batches."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType

from firmlake.functions.text import REPLACEMENT_CHARACTER
from firmlake.operators.timeline import Timeline
from firmlake.schemas import layout
from firmlake.sources.literals import create_literal_df
from firmlake.sources.register import read_table

CODE_COLUMNS = ("natureza_juridica", "qualificacao_responsavel", "cod_porte")

_COLUMN_METADATA_SCHEMA = layout(
    column_id=IntegerType(),
    table_name=StringType(),
    column_name=StringType(),
    is_text=BooleanType(),
)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact null, distinct, top-value and garbled-text counts and max length per column.

    Supports string, integer and float columns. Each table is scanned once, and all statistics are
    derived from a single count per column and value.
    """
    column_metadata, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        stack_args = []
        for name, data_type in df.dtypes:
            is_text = data_type == "string"
            text_expr, number_expr = (name, "NULL") if is_text else ("NULL", name)
            stack_args.append(
                f"{len(column_metadata)}, string({text_expr}), double({number_expr})"
            )
            column_metadata.append((len(column_metadata), table_name, name, is_text))
        stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_id, text, number)"
        unpivoted_dfs.append(df.selectExpr(stack_expr))
    stats = (
        reduce(DataFrame.unionByName, unpivoted_dfs)
        .groupBy("column_id", "text", "number")
        .count()
        .withColumn("is_null", F.expr("text IS NULL AND number IS NULL"))
        .withColumn("is_garbled", F.col("text").contains(REPLACEMENT_CHARACTER))
        .groupBy("column_id")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(is_null, count, 0)) AS null_count"),
            F.expr("count_if(NOT is_null) AS distinct_count"),
            F.expr("max(IF(is_null, 0, count)) AS top_count"),
            F.expr("max(length(text)) AS max_length"),
            F.expr("sum(IF(is_garbled, count, 0)) AS garbled_count"),
        )
    )
    count_columns = [
        "row_count",
        "null_count",
        "distinct_count",
        "top_count",
        "garbled_count",
    ]
    return (
        create_literal_df(stats.sparkSession, column_metadata, _COLUMN_METADATA_SCHEMA)
        .join(stats, "column_id", "left")
        .fillna(0, count_columns)
        .withColumn("garbled_count", F.expr("IF(is_text, garbled_count, NULL)"))
        .drop("column_id", "is_text")
    )


def measure_drift(
    versions: DataFrame, columns: Sequence[str] = CODE_COLUMNS
) -> DataFrame:
    """Compute the row count ratio, null rate and ``drift`` for each batch and column.

    ``drift`` is the total variation distance from the previous batch's value distribution: 0 for
    identical distributions, 1 when they have no values in common.
    """
    timeline = Timeline.of(versions)
    string_columns = [F.col(name).cast("string").alias(name) for name in columns]
    unpivoted = versions.unpivot("batch_id", string_columns, "column_name", "value")
    value_counts = (
        timeline.steps(unpivoted.groupBy("batch_id", "column_name", "value").count())
        .groupBy("batch_id", "column_name", "value")
        .agg(
            F.expr("sum(IF(is_later, count, 0)) AS new_rows"),
            F.expr("sum(IF(is_later, 0, count)) AS old_rows"),
        )
    )
    totals = value_counts.groupBy("batch_id", "column_name").agg(
        F.sum("new_rows").alias("new_total"), F.sum("old_rows").alias("old_total")
    )
    # Safe to broadcast: totals has one row per batch and column, and the batch count is bounded.
    return (
        value_counts.join(F.broadcast(totals), ["batch_id", "column_name"])
        .groupBy("batch_id", "column_name")
        .agg(
            F.expr("max(new_total / old_total) AS row_ratio"),
            F.expr(
                "sum(IF(value IS NULL, new_rows, 0)) / max(new_total) AS null_share"
            ),
            F.expr(
                "least(sum(abs(new_rows / new_total - old_rows / old_total)) / 2, 1) AS drift"
            ),
        )
    )


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both Silver tables."""
    table_names = ("empresas", "socios")
    return profile_columns(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def code_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each code column between consecutive company batches."""
    return measure_drift(read_table(spark, data_dir, "empresa_versions"))
