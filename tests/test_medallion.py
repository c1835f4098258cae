"""End-to-end runs over a real landing folder. All records and corrupt archives are synthetic."""

import os
from collections import Counter
from unittest import mock

import pytest

from firmlake.errors import CorruptArchiveError, MissingDataError
from firmlake.functions.times import month_bounds
from firmlake.operators.profile import ProfileRule
from firmlake.plans.bronze import Ingested, bronze_ingest_strict, bronze_land, ingest
from firmlake.plans.deliveries import get_ingestion_times
from firmlake.plans.lake import Lake
from firmlake.plans.medallion import (
    RunOptions,
    load_gold,
    load_silver,
    medallion_monthly_runs,
    rebuild,
    rebuild_from_text,
    refresh,
    roll_back,
    run,
)
from firmlake.sources.landing import list_folder
from firmlake.sources.tables import new_batch_id
from tests.support.brute_force import (
    read_delivery_archives,
    build_gold_from_lines,
    extract_record_lines,
)
from tests.support.build import (
    COMPANY_HEADER,
    PARTNER_HEADER,
    make_zip_with_bad_checksum,
    make_zip,
)
from tests.support.compare import assert_rows, rows_of
from tests.support.registers import read_rows

JUNE, JULY = "20250601_000000", "20250701_000000"
JUNE_GOLD = [("1", 2, True, True), ("2", 1, False, False)]


def company_archive(*records):
    return make_zip("\n".join([COMPANY_HEADER, *records]))


def partner_archive(*records):
    return make_zip("\n".join([PARTNER_HEADER, *records]))


@pytest.fixture
def refresh_as(spark, landing, lake):
    """Seed the landing folder with a three-archive delivery and return a function to run a batch."""
    (landing / "Empresas0.zip").write_bytes(company_archive("1;A;2062;49;10;03"))
    (landing / "Empresas1.zip").write_bytes(company_archive("2;B;2062;49;10;03"))
    partners_zip = partner_archive("1;2;X;;49", "1;3;Y;;foreign", "2;2;Z;;49")
    (landing / "Socios0.zip").write_bytes(partners_zip)
    return lambda batch_id, **options: refresh(
        spark, str(landing), lake.root, batch_id, RunOptions(**options)
    )


def test_publishes_all_parts_of_multipart_delivery(spark, refresh_as, landing):
    assert refresh_as(JUNE) == Ingested(JUNE, consumed=3, broken=0)
    assert_rows(spark.table("gold_empresas"), JUNE_GOLD)
    assert (spark.table("empresa").count(), spark.table("socio").count()) == (2, 3)
    assert len(list(landing.iterdir())) == 3


def test_rerun_is_idempotent(spark, refresh_as, lake):
    refresh_as(JUNE)
    initial_counts = rows_of(lake.stored_counts())
    for batch_id in (JUNE, JULY):
        assert refresh_as(batch_id).consumed == 0
        assert_rows(lake.stored_counts(), initial_counts)
        assert_rows(spark.table("gold_empresas"), JUNE_GOLD)


def test_newer_batch_replaces_its_category_and_can_be_rolled_back(
    spark, refresh_as, landing, lake
):
    refresh_as(JUNE)
    (landing / "Socios0.zip").write_bytes(partner_archive("2;2;Z;;49", "2;2;W;;49"))
    assert refresh_as(JUNE) == Ingested(JUNE, consumed=0, broken=0, pending=1)
    assert_rows(spark.table("gold_empresas"), JUNE_GOLD)
    assert refresh_as(JULY).consumed == 1
    assert_rows(spark.table("gold_empresas"), [("2", 2, False, True)])
    refresh_as(JUNE)
    assert_rows(spark.table("gold_empresas"), [("2", 2, False, True)])
    assert lake.bronze.partitions("socio") == [JUNE, JULY]

    with pytest.raises(MissingDataError):
        roll_back(lake, "20250101_000000")
    roll_back(lake, "20250615_000000")
    assert_rows(spark.table("gold_empresas"), JUNE_GOLD)
    assert spark.table("socio").count() == 3


def test_corrupt_archive_is_quarantined_and_retried(spark, refresh_as, landing, lake):
    (landing / "Socios1.zip").write_bytes(
        make_zip_with_bad_checksum("cnpj\n2;2;LOST;;49\n")
    )
    assert refresh_as(JUNE) == Ingested(JUNE, consumed=3, broken=1)
    assert_rows(
        lake.quarantine.read().select("file_path", "batch_id"), [("Socios1.zip", JUNE)]
    )
    assert_rows(spark.table("gold_empresas"), JUNE_GOLD)
    assert refresh_as(JULY) == Ingested(JULY, consumed=0, broken=1)


def test_strict_mode_ingests_nothing_until_all_archives_are_valid(
    spark, refresh_as, landing, lake
):
    (landing / "Socios1.zip").touch()
    with pytest.raises(CorruptArchiveError):
        refresh_as(JUNE, strict=True)
    assert lake.bronze.read().isEmpty() and lake.ledger.read().isEmpty()
    (landing / "Socios1.zip").write_bytes(partner_archive("2;2;W;;49"))
    assert refresh_as(JUNE, strict=True).consumed == 4
    assert_rows(spark.table("gold_empresas"), [JUNE_GOLD[0], ("2", 2, False, True)])


def test_empty_archive_is_recorded_in_ledger_but_raises_missing_data(
    refresh_as, landing, lake
):
    (landing / "Socios0.zip").write_bytes(make_zip(("folder/", "")))
    with pytest.raises(MissingDataError, match="socio"):
        refresh_as(JUNE)
    assert lake.ledger.read().count() == 3
    assert lake.companies.current() is None and lake.gold.current() is None


def test_reads_headerless_files_with_encoding_detection(spark, refresh_as, landing):
    (landing / "Socios0.zip").write_bytes(make_zip("1;2;JOÃO;;49".encode("iso-8859-1")))
    refresh_as(JUNE, header=False, encoding="detect")
    assert_rows(spark.table("socio"), [("1", 2, "JOÃO", None, "49")])


@pytest.mark.parametrize(
    ("table", "step"),
    [("ledger", "replace_partitions"), ("partners", "commit"), ("gold", "commit")],
)
def test_retry_after_crash_causes_no_data_loss_or_duplicates(
    spark, refresh_as, landing, lake, table, step
):
    refresh_as(JUNE)
    (landing / "Empresas2.zip").write_bytes(company_archive("3;C;2062;49;10;03"))
    (landing / "Socios2.zip").write_bytes(partner_archive("3;2;U;;49", "3;2;V;;49"))
    failure_patch = mock.patch.object(
        getattr(lake, table), step, side_effect=ConnectionError
    )
    with failure_patch, pytest.raises(ConnectionError):
        run(lake, list_folder(spark, str(landing)), JULY)
    assert_rows(spark.table("gold_empresas"), JUNE_GOLD)
    assert spark.table("empresa").count() == 2

    refresh_as(JULY)
    assert_rows(spark.table("gold_empresas"), [("3", 2, False, True)])
    expected = {"bronze": 13, "ledger": 5, "empresa": 1, "socio": 2, "gold_empresas": 1}
    assert_rows(lake.stored_counts(), expected.items())


def test_retry_succeeds_and_leaves_late_arriving_file_pending(
    spark, refresh_as, landing, lake
):
    failure_patch = mock.patch.object(
        lake.partners, "commit", side_effect=ConnectionError
    )
    with failure_patch, pytest.raises(ConnectionError):
        run(lake, list_folder(spark, str(landing)), JUNE)
    (landing / "Socios9.zip").write_bytes(partner_archive("9;2;LATE;;49"))
    assert refresh_as(JUNE).pending == 1
    assert_rows(spark.table("gold_empresas"), JUNE_GOLD)


def test_each_stage_runs_independently_and_writes_only_its_own_table(
    spark, refresh_as, landing, lake
):
    def count_versions():
        return [len(table.history()) for table in lake.served.values()]

    with pytest.raises(MissingDataError):
        load_silver(lake, "socio", JUNE)
    ingest(lake, list_folder(spark, str(landing)), JUNE)
    load_silver(lake, "socio", JUNE)
    assert count_versions() == [0, 1, 0] and spark.table("socio").count() == 3
    with pytest.raises(MissingDataError):
        load_gold(lake, JUNE)
    load_silver(lake, "empresas", JULY)
    load_gold(lake, JULY)
    assert_rows(spark.table("gold_empresas"), JUNE_GOLD)
    load_gold(lake, JULY, ProfileRule(size_code="05"))
    assert (
        count_versions() == [1, 1, 2]
        and spark.table("gold_empresas").filter("doc_alvo").isEmpty()
    )
    with mock.patch.object(
        lake.bronze, "read", side_effect=AssertionError("Bronze was scanned")
    ):
        assert list(get_ingestion_times(lake, "socio")) == [JUNE]


def test_failed_silver_load_leaves_tables_unchanged(spark, refresh_as, lake):
    refresh_as(JUNE)
    failure_patch = mock.patch.object(
        lake.partners, "stage", side_effect=ConnectionError
    )
    with failure_patch, pytest.raises(ConnectionError):
        rebuild(lake, JULY)
    assert [table.current().batch_id for table in lake.served.values()] == [JUNE] * 3


def test_rollback_skips_partially_committed_run(spark, refresh_as, lake):
    refresh_as(JUNE)
    lake.companies.replace(lake.companies.read().limit(0), JULY)
    roll_back(lake, JULY)
    assert spark.table("empresa").count() == 2


def test_tables_can_be_published_in_another_database(spark, refresh_as, landing, lake):
    spark.sql("CREATE DATABASE register")
    run(Lake(spark, lake.root, "register"), list_folder(spark, str(landing)), JUNE)
    assert_rows(spark.table("register.gold_empresas"), JUNE_GOLD)


def test_extracted_files_are_selected_by_modification_time(spark, landing, lake):
    contents = {
        "socio_2.csv": "header\n9;2;OLDER;;49",
        "socio_1.csv": "header\n1;2;X;;49\n1;3;Y;;foreign",
        "socio_3.txt": "header\n9;2;OTHER;;49",
    }
    for mtime, (name, content) in enumerate(contents.items(), 1):
        (landing / name).write_text(content)
        os.utime(landing / name, (mtime, mtime))
    with pytest.raises(MissingDataError, match="empresas_"):
        rebuild_from_text(lake, str(landing), JUNE)
    (landing / "empresas_1.csv").write_text("header\n1;A;2062;49;10;03")
    rebuild_from_text(lake, str(landing), JUNE)
    assert_rows(spark.table("gold_empresas"), JUNE_GOLD[:1])


def test_month_upper_bound_is_start_of_next_month():
    assert [new_batch_id(bound) for bound in month_bounds("2025-06")] == [JUNE, JULY]
    assert new_batch_id(month_bounds("2025-02")[1]) == "20250301_000000"
    assert new_batch_id(month_bounds("2025-12")[1]) == "20260101_000000"


@pytest.fixture(params=["sample_register", "awkward_register", "empty_register"])
def register(request):
    return request.getfixturevalue(request.param)


def month_of(file):
    return f"{file['modified_at']:%Y-%m}"


def test_routes_archives_by_category(spark, register):
    archives = read_delivery_archives(read_rows(register, "landing_files"))
    expected = [
        (a["category"], a["file_path"], len(a["lines"])) for a in archives if a["lines"]
    ]
    assert_rows(bronze_land(spark, register), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_strict_ingestion_rejects_months_with_corrupt_archives(spark, register):
    archives = read_delivery_archives(read_rows(register, "landing_files"))
    rejected_months = {
        month_of(archive) for archive in archives if archive["lines"] is None
    }
    archive_counts = Counter()
    corrupt_counts = Counter()
    line_counts = Counter()
    for archive in archives:
        key = month_of(archive), archive["category"]
        archive_counts[key] += 1
        corrupt_counts[key] += archive["lines"] is None
        line_counts[key] += 0 if key[0] in rejected_months else len(archive["lines"])
    expected = [
        (
            *key,
            archive_counts[key],
            corrupt_counts[key],
            key[0] not in rejected_months,
            line_counts[key],
        )
        for key in archive_counts
    ]
    assert_rows(bronze_ingest_strict(spark, register), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_monthly_runs_match_brute_force(spark, register):
    landing_files = read_rows(register, "landing_files")
    expected, silver, corrupt_count = [], {}, 0
    for month in sorted(set(map(month_of, landing_files))):
        month_archives = [
            archive
            for archive in read_delivery_archives(landing_files)
            if month_of(archive) == month
        ]
        valid_archives = [
            archive for archive in month_archives if archive["lines"] is not None
        ]
        corrupt_count += len(month_archives) - len(valid_archives)
        for category in {
            archive["category"] for archive in valid_archives if archive["lines"]
        }:
            silver[category] = extract_record_lines(valid_archives, category)
        row_counts = [None] * 4
        if len(silver) == 2:
            gold = build_gold_from_lines(silver["empresas"], silver["socio"])
            targets = [row for row in gold if row[-1]]
            row_counts = map(len, (silver["empresas"], silver["socio"], gold, targets))
        expected.append((month, len(valid_archives), corrupt_count, *row_counts))
    assert_rows(medallion_monthly_runs(spark, register), expected)
