"""Test merges, backfills and history tables, focusing on idempotency and out-of-order runs."""

import pytest
from pyspark.sql import functions as F

from firmlake.errors import BatchConflictError
from firmlake.history.periods import CompanyHistory
from firmlake.operators.companies import deduplicate_by_cnpj
from firmlake.operators.timeline import Timeline
from firmlake.plans.gold_history import IncrementalGold, SilverHistory, backfill
from firmlake.plans.merges import (
    MERGED_COMPANY_SCHEMA,
    MERGED_PARTNER_SCHEMA,
    replace_partner_lists,
    upsert_companies,
)
from firmlake.sources.register import read_versions
from firmlake.sources.tables import VersionedTable
from tests.support.build import companies, company, partner, partners
from tests.support.compare import assert_rows, rows_of


@pytest.fixture
def silver(spark, awkward_register):
    return SilverHistory(*read_versions(spark, awkward_register))


def test_repeated_upsert_leaves_values_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), MERGED_COMPANY_SCHEMA)
    existing_df = companies(
        spark, [company("1"), company("2"), company("3", None), company(None)]
    )
    table.replace(existing_df.withColumn("merge_action", F.lit("inserted")), "1")
    merged_rows = [company("1"), company("2", None), company("3", None), company("4")]
    for actions in (["updated", "unchanged", "inserted"], ["unchanged"] * 3):
        result_df = upsert_companies(table, companies(spark, merged_rows[1:]), "2")
        assert_rows(
            result_df,
            [(*row, action) for row, action in zip(merged_rows, ["kept", *actions])],
        )


def test_replace_partner_lists_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), MERGED_PARTNER_SCHEMA)
    unchanged_rows = [partner("2"), partner("2"), partner(None)]
    existing_df = partners(spark, [partner("1", name="LEAVES"), *unchanged_rows])
    table.replace(existing_df.withColumn("origin", F.lit("stored")), "1")
    new_rows = [partner("1", name="JOINS")] * 2
    expected = [(*row, "delivered") for row in new_rows] + [
        (*row, "stored") for row in unchanged_rows
    ]
    for _ in range(2):
        incoming_df = partners(spark, [*new_rows, partner(None, name="DROPPED")])
        assert_rows(replace_partner_lists(table, incoming_df, "2"), expected)


def test_repeated_backfill_overwrites_only_requested_batch(tmp_path, silver):
    initial_rows = rows_of(backfill(silver, str(tmp_path)))
    batch_id = silver.runs.batch_ids[2]
    corrected_silver = SilverHistory(
        silver.companies, silver.partners.filter("tipo_socio = 2")
    )
    expected = [row for row in initial_rows if row[0] != batch_id]
    expected += [
        (batch_id, *row) for row in rows_of(corrected_silver.gold_at(batch_id))
    ]
    assert_rows(backfill(corrected_silver, str(tmp_path), [batch_id]), expected)


def test_backfill_clears_batch_when_result_is_empty(tmp_path, silver):
    initial_rows = rows_of(backfill(silver, str(tmp_path)))
    batch_id = silver.runs.batch_ids[2]
    silver_without_partners = SilverHistory(silver.companies, silver.partners.limit(0))
    assert any(row[0] == batch_id for row in initial_rows)
    assert_rows(
        backfill(silver_without_partners, str(tmp_path), [batch_id]),
        [row for row in initial_rows if row[0] != batch_id],
    )


def test_incremental_gold_matches_full_rebuild_after_each_batch(
    spark, tmp_path, silver
):
    gold = IncrementalGold(spark, str(tmp_path))
    for batch_id in silver.runs.batch_ids:
        changes = rows_of(gold.update(silver.gold_at(batch_id), batch_id))
        assert_rows(gold.update(silver.gold_at(batch_id), batch_id), changes)
        assert_rows(gold.read(), silver.gold_at(batch_id))
    with pytest.raises(BatchConflictError):
        gold.update(gold.read(), "20200101_000000")


def test_batch_without_changes_is_recorded_as_applied(spark, tmp_path, silver):
    gold = IncrementalGold(spark, str(tmp_path))
    snapshot_df = silver.gold_at(silver.runs.batch_ids[-1])
    gold.update(snapshot_df, "1")
    assert gold.update(snapshot_df, "2").isEmpty()
    assert gold.update(snapshot_df.limit(1), "2").isEmpty()
    assert_rows(gold.read(), snapshot_df)


def test_incremental_history_merge_matches_full_rebuild(spark, tmp_path, silver):
    versions_df = silver.companies
    timeline = Timeline.of(silver.companies)
    merged, rebuilt = (CompanyHistory(spark, str(tmp_path / name)) for name in "ab")
    rebuilt.rebuild(versions_df, timeline)
    for batch_id in timeline.batch_ids:
        snapshot_df = timeline.version(versions_df, batch_id)
        merged.merge(snapshot_df, batch_id)
        merged.merge(snapshot_df, batch_id)
        assert_rows(rebuilt.as_of(batch_id), deduplicate_by_cnpj(snapshot_df))
    assert_rows(merged.read(), rebuilt.read())
    with pytest.raises(BatchConflictError):
        merged.merge(snapshot_df, timeline.batch_ids[0])
