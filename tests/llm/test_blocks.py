import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmlake.llm.arrays import distinct, portions, sorting_order
from firmlake.llm.blocks import (
    BLOCK_SCHEMA,
    ShardRouter,
    StoredShards,
    serialize_blocks,
    group_by_kind,
    pack,
    map_shards,
    deserialize_block,
)
from firmlake.llm.links import search_in_tiles
from firmlake.llm.workers import map_batches
from tests.support.compare import assert_rows, metric_total


def test_serialization_round_trips_any_dtype_and_shape():
    columns = {
        "numbers": np.array([-1, 2**40, 7]),
        "ascending": np.array([-(2**63), -1, -1, 2**63 - 1]),
        "zeros": np.zeros(3, np.int32),
        "hashes": np.array([2**64 - 1], np.uint64),
        "matrix": np.arange(12, dtype=np.uint8).reshape(3, 4)[:, ::2],
        "flags": np.array([True, False]),
        "nothing": np.zeros(0, np.float32),
    }
    for name, values in deserialize_block(pack(columns)).items():
        np.testing.assert_array_equal(values, columns[name], strict=True)


def test_portions_splits_all_input_into_bounded_chunks():
    sizes = np.array([0, 5, 5, 90, 0, 3, 9, 9, 1, 0])
    chunks = [sizes[chunk_slice] for chunk_slice in portions(sizes, 10)]
    assert np.concatenate(chunks).tolist() == sizes.tolist()
    assert all(chunk[:-1].sum() < 10 for chunk in chunks)


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3)))
def test_sorting_order_and_distinct_match_numpy(numbers):
    for keys in (
        np.array(numbers, np.int64),
        np.array(numbers, np.int64).view(np.uint64),
    ):
        assert sorting_order(keys).tolist() == np.argsort(keys, kind="stable").tolist()
        values, inverse = distinct(keys)
        assert (
            values.tolist() == np.unique(keys).tolist()
            and (values[inverse] == keys).all()
        )


@pytest.mark.parametrize("fan_out", [64, 4])
def test_routes_records_to_shards_in_one_or_more_hops(spark, fan_out):
    router = ShardRouter(30, fan_out)

    def route_batches(batches):
        for batch in batches:
            numbers = batch["id"].to_numpy()
            for kind in ("b", "a"):
                routed_blocks = router.send(kind, numbers % 30, {"number": numbers})
                if len(routed_blocks) > fan_out:
                    raise ValueError("a task fed too many destinations")
                yield routed_blocks

    def sum_by_kind(shard, shard_blocks):
        sums = {
            kind: [records["number"].sum()]
            for kind, records in group_by_kind(shard_blocks).items()
        }
        yield pa.record_batch({"shard": [shard], **sums})

    blocks = router.deliver(
        map_batches(spark.range(0, 3000, 1, 3), route_batches, BLOCK_SCHEMA)
    )
    expected = [(shard, *[sum(range(shard, 3000, 30))] * 2) for shard in range(30)]
    assert_rows(map_shards(blocks, sum_by_kind, "shard long, a long, b long"), expected)


def test_stored_shards_are_not_shuffled_when_cogrouped_with_new_blocks(spark, tmp_path):
    def create_blocks_df(kind, shards):
        batch = serialize_blocks(
            kind, [(shard, {"number": np.array([shard])}) for shard in shards]
        )
        return spark.createDataFrame(pa.table(batch))

    def sum_shard(shard, shard_blocks):
        total = sum(
            records["number"].sum() for records in group_by_kind(shard_blocks).values()
        )
        yield serialize_blocks("sum", [(shard, {"number": np.array([total])})])

    tables_before = spark.catalog.listTables()
    stored_shards = StoredShards.build(
        create_blocks_df("a", [*range(7)] * 2), sum_shard, 7, str(tmp_path / "shards")
    )
    result_df = stored_shards.meet(create_blocks_df("b", [2, 5]), sum_shard)
    totals = [
        (row.shard, *deserialize_block(row.block)["number"].tolist())
        for row in result_df.collect()
    ]
    assert_rows(totals, enumerate([0, 2, 6, 6, 8, 15, 12]))
    assert metric_total(result_df, "shuffleRecordsWritten") == 2
    assert spark.catalog.listTables() == tables_before


def test_skewed_shard_is_split_into_bounded_tiles_covering_each_pair_once(spark):
    entries = spark.range(2000).selectExpr(
        "0L AS shard", "id % 4 = 0 AS resident", "id AS node"
    )

    def measure_tile(_, indexed_entries, probes):
        return pa.table({"residents": [len(indexed_entries)], "probes": [len(probes)]})

    tiles = search_in_tiles(
        entries, measure_tile, "residents long, probes long", 200
    ).toPandas()
    assert (tiles.residents * tiles.probes).sum() == 500 * 1500
    assert tiles.max().max() < 260
