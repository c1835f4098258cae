import os

import pytest

from firmlake.operators.skew import ROWS_PER_TASK_SETTING
from firmlake.plans.lake import Lake
from firmlake.session import build_session
from tests.support.build import settings
from tests.support.registers import make_edge_case_tables, write_register


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Reduce codegen and buffer allocation overhead, which dominates thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.useIdInClassName": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_register():
    """Return the path to a realistic register with about 6,000 companies."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_register(tmp_path_factory):
    """Return the path to a tiny edge-case register with nulls, duplicates, ties and unusual text."""
    return write_register(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_register(tmp_path_factory):
    return write_register(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_on_a_cluster(spark):
    """Force large-table code paths on tiny tables: salted keys, no broadcast, multiple partitions."""
    with settings(
        spark,
        {
            ROWS_PER_TASK_SETTING: "5",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    ):
        yield


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    return folder
