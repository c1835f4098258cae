from collections import Counter, defaultdict
from pathlib import Path

import pytest

from firmlake.plans.lake import Lake
from firmlake.plans.retention import Retention, lake_retention, plan_retention
from firmlake.sources.landing import to_arrow_uri
from firmlake.sources.scratch import TemporaryFolder, materialize, scratch_scope
from tests.support.build import parse_utc_timestamp
from tests.support.compare import assert_rows
from tests.support.registers import read_rows


def expected_report(register, policy):
    for name, table in [("empresa", "empresa_versions"), ("socio", "socio_versions")]:
        row_counts = Counter(row["batch_id"] for row in read_rows(register, table))
        cutoff_batch = max(
            (batch for batch in row_counts if batch <= policy.silver_from), default=""
        )
        for batch, count in row_counts.items():
            yield name, batch, batch >= cutoff_batch, count, count * (
                batch >= cutoff_batch
            )
    ingest_times = defaultdict(list)
    for row in read_rows(register, "bronze_lines"):
        ingest_times[row["category"], row["batch_id"]].append(row["ingested_at"])
    for (category, batch), batch_times in ingest_times.items():
        _, latest_batch = max(
            (max(times), key[1])
            for key, times in ingest_times.items()
            if key[0] == category
        )
        is_kept = batch == latest_batch or max(batch_times) >= policy.bronze_from
        yield f"bronze_{category}", batch, is_kept, len(batch_times), len(
            batch_times
        ) * is_kept


@pytest.mark.parametrize(
    "name", ["sample_register", "awkward_register", "empty_register"]
)
def test_reports_retained_and_expired_batches(spark, request, name):
    register = request.getfixturevalue(name)
    assert_rows(lake_retention(spark, register), expected_report(register, Retention()))


def test_retention_deletes_expired_data_and_is_idempotent(spark, awkward_register):
    policy = Retention("20240901_000000", parse_utc_timestamp("2024-09-01"))
    report_df = lake_retention(spark, awkward_register, policy)
    assert_rows(report_df, expected_report(awkward_register, policy))
    root = next(file for file in report_df.inputFiles() if "/silver/" in file).split(
        "/silver/"
    )[0]
    lake = Lake(spark, root)
    assert not list(Path(to_arrow_uri(root)).rglob("*20240715_120000*"))
    assert all(decision.is_kept for decision in plan_retention(lake, policy))
    assert not lake.companies.read(lake.companies.as_of(policy.silver_from)).isEmpty()


def test_temporary_folder_refuses_to_remove_root_or_outside_paths(spark, tmp_path):
    folder = TemporaryFolder(spark, "own")
    for path in (str(tmp_path), f"{folder.path}/../other", folder.path):
        with pytest.raises(ValueError):
            folder.remove(path)


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(3)).inputFiles()
    assert scoped_files and not any(
        Path(to_arrow_uri(file)).exists() for file in scoped_files
    )
    assert unscoped_df.count() == 3
