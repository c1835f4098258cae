"""Helpers for order-insensitive row comparison, Spark plan inspection and DuckDB queries."""

import math
import uuid
from datetime import datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from firmlake.sources.register import TABLES


def rows_of(result):
    """Convert a DataFrame, Arrow table or iterable of rows to a sorted list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        map(tuple, result), key=lambda row: [_sort_key(value) for value in row]
    )


def _sort_key(value):
    if value is None or value != value:
        return 0, value is None
    if isinstance(value, datetime):
        return 1, value.timestamp()
    return (1, value) if isinstance(value, int | float | Decimal) else (2, str(value))


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-13)
    return left == right


def assert_rows(actual, expected):
    """Assert that rows match in any order, tolerating rounding error in floating-point sums."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def run_sql(register_dir, query):
    """Run a DuckDB query against the tables in a register directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{register_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, register_dir, query):
    expected = run_sql(register_dir, query)
    assert df.columns == expected.column_names
    assert_rows(df, expected)


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def max_codegen_method_size(df):
    """Return the size in bytes of the largest codegen method in a plan without shuffles."""
    debug = df.sparkSession._jvm.org.apache.spark.sql.execution.debug.package
    stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
    return max(stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size()))


def metric_total(df, metric_name):
    """Sum a metric over the executed plan. The DataFrame must already have been collected."""
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes.extend(
                node.children().apply(n) for n in range(node.children().size())
            )
            total += (
                node.metrics().apply(metric_name).value()
                if node.metrics().contains(metric_name)
                else 0
            )
    return total


def stage_totals(spark, action, *metric_names):
    """Run the action and sum the given metrics over all stages it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = map(status_store.lastStageAttempt, stage_ids)
    return sum(getattr(stage, name)() for stage in stages for name in metric_names)


def shuffled_columns(df):
    """Return the set of column names for each shuffle exchange in the physical plan."""

    def to_list(scala_seq):
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.initialPlan())
        elif node.nodeName() == "Exchange":
            shuffles.append({column.name() for column in to_list(node.output())})
        nodes.extend(to_list(node.children()))
    return shuffles
