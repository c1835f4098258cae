from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from firmlake.errors import FirmlakeError, MissingDataError, SchemaMismatchError
from firmlake.schemas import layout
from firmlake.sources.catalog import publish
from firmlake.sources.scratch import (
    TemporaryFolder,
    cut_and_count,
    estimated_bytes,
    materialize,
    shared_root,
)
from firmlake.sources.tables import IncrementalTable, PartitionedTable, VersionedTable
from tests.support.build import table
from tests.support.compare import assert_rows

KEY_VALUE_SCHEMA = layout(key=StringType(), value=LongType())


@pytest.fixture
def pairs(spark):
    return lambda **values: table(spark, KEY_VALUE_SCHEMA, values.items())


@pytest.fixture
def versioned(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "it's a table"), KEY_VALUE_SCHEMA)


def test_read_returns_latest_committed_version(versioned, pairs):
    with pytest.raises(MissingDataError):
        versioned.read()
    versioned.replace(pairs(a=1), "1")
    first_snapshot_df = versioned.read()
    versioned.replace(pairs(b=2), "2")
    versioned.stage(pairs(c=3), "3")
    assert_rows(versioned.read(), [("b", 2)])
    assert_rows(first_snapshot_df, [("a", 1)])


def test_failed_write_leaves_table_unchanged(spark, versioned, pairs):
    versioned.replace(pairs(a=1), "1")
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "IF(id = 99, raise_error('lost'), 'b') AS key", "id AS value"
    )
    with pytest.raises(Exception, match="lost"):
        versioned.replace(failing_df, "2")
    assert_rows(versioned.read(), [("a", 1)])


def test_time_travel_and_rollback(versioned, pairs):
    for batch_id, value in [("10", 1), ("20", 2), ("20", 3), ("30", 4)]:
        versioned.replace(pairs(a=value), batch_id)
    assert versioned.as_of("09") is None
    assert_rows(versioned.read(versioned.as_of("10")), [("a", 1)])
    versioned.commit(versioned.as_of("25"))
    assert_rows(versioned.read(), [("a", 3)])
    assert_rows(versioned.read(versioned.as_of("99")), [("a", 4)])


def test_rejects_schema_mismatch_and_unsafe_batch_id(versioned, pairs):
    with pytest.raises(SchemaMismatchError):
        versioned.replace(pairs(a=1).withColumn("value", F.lit("text")), "1")
    with pytest.raises(ValueError, match="batch id"):
        versioned.replace(pairs(a=1), "../1")
    assert versioned.history() == []


def test_overwrite_replaces_only_matching_partitions(spark, tmp_path, pairs):
    partitioned = PartitionedTable(
        spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, ["key"]
    )
    assert partitioned.read().isEmpty()
    partitioned.replace_partitions(pairs(a=1, b=2))
    partitioned.replace_partitions(pairs(b=3, c=4))
    partitioned.replace_partitions(pairs())
    assert partitioned.partitions() == ["a", "b", "c"]
    assert_rows(partitioned.read(), [("a", 1), ("b", 3), ("c", 4)])


def test_increments_apply_exactly_once_across_retries_and_compaction(
    spark, tmp_path, pairs
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    totals = IncrementalTable(
        spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, sum_by_key, compact_after=2
    )
    for increment_id in "11223":
        totals.apply(pairs(a=int(increment_id)), increment_id)
        assert_rows(totals.read(), [("a", sum(range(int(increment_id) + 1)))])
    assert_rows(totals.unmerged(), [("a", 3, "2"), ("a", 3, "3")])


def test_republish_leaves_no_stale_rows(spark, versioned, pairs):
    for value in (1, 2):
        versioned.replace(pairs(a=value), str(value))
        publish(versioned, "published_pairs")
        assert_rows(spark.sql("SELECT * FROM published_pairs"), [("a", value)])


def test_publish_succeeds_after_previous_version_expires(
    spark, tmp_path, versioned, pairs
):
    spark.sql(
        f"CREATE TABLE expired ({KEY_VALUE_SCHEMA.toDDL()}) USING parquet LOCATION '{tmp_path}/gone'"
    )
    versioned.replace(pairs(a=1), "1")
    publish(versioned, "expired")
    assert_rows(spark.table("expired"), [("a", 1)])


def test_publish_does_not_overwrite_unrelated_table_with_same_name(
    spark, versioned, pairs
):
    pairs(theirs=0).write.saveAsTable("taken_name")
    versioned.replace(pairs(a=1), "1")
    with pytest.raises(SchemaMismatchError):
        publish(versioned, "taken_name")
    assert_rows(spark.table("taken_name"), [("theirs", 0)])


def test_temporary_folder_uses_shared_root_and_is_removed_on_exit(spark, pairs):
    with TemporaryFolder(spark, "trial") as path:
        materialize(pairs(a=1), path)
        assert spark.conf.get("spark.checkpoint.dir", "firmlake-") in path
        assert Path(urlparse(path).path).is_dir()
    assert not Path(urlparse(path).path).exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(FirmlakeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_size_estimates_stay_bounded_across_repeated_self_joins(spark):
    df = spark.range(3)
    for _ in range(8):
        df, count = cut_and_count(df.join(df, "id").join(df, "id").join(df, "id"))
        assert count == 3
        assert estimated_bytes(df).bit_length() < 10_000
