"""Test that jobs return complete results when tasks fail midway, as they do on executor loss."""

from pyspark import TaskContext

from firmlake.operators.components import connected_components
from firmlake.plans.bronze import Ingested, ingest
from firmlake.plans.gold import replace_and_publish
from tests.support.brute_force import gold_of
from tests.support.build import (
    companies,
    create_landing_files_df,
    partners,
    table,
    make_zip,
)
from tests.support.compare import assert_rows
from tests.support.registers import make_edge_case_tables


def failing_once(rows):
    """Return the same rows, but fail each task's first attempt after it emits all its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")

    return rows.mapInArrow(fail_first_attempt, rows.schema)


def test_ingest_recovers_from_task_failure(spark, lake):
    # The corrupt archive is synthetic test data.
    archives_df = create_landing_files_df(
        spark, {"socios1.zip": make_zip("a\nb"), "socios2.zip": b"not a ZIP"}
    )
    assert ingest(lake, failing_once(archives_df), "1") == Ingested(
        "1", consumed=1, broken=1
    )
    assert_rows(lake.bronze.read().select("line"), [("a",), ("b",)])


def test_silver_and_gold_writes_recover_from_task_failure(spark, lake):
    tables = make_edge_case_tables()
    silver_dfs = companies(spark, tables["empresas"]), partners(spark, tables["socios"])
    replace_and_publish(lake, *map(failing_once, silver_dfs), "1")
    assert_rows(lake.gold.read(), gold_of(tables["empresas"], tables["socios"]))


def test_connected_components_recovers_from_task_failure(spark):
    edges_df = table(spark, "src INT, dst INT", [(n, n + 1) for n in range(20)])
    assert_rows(
        connected_components(failing_once(edges_df)), [(n, 0, 21) for n in range(21)]
    )
