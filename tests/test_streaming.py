"""Test streaming jobs by restarting them between increments and replaying the last micro-batch."""

import os
import random
from pathlib import Path

import pytest

from firmlake import schemas
from firmlake.operators.profile import summarize_partners
from firmlake.plans.medallion import refresh
from firmlake.sources.scratch import materialize
from firmlake.streaming.archives import ArchiveIngest, DeliverySessions
from firmlake.streaming.gold import GoldProfile, NewPartnershipAlerts
from firmlake.streaming.job import (
    format_micro_batch_id,
    read_landing_stream,
    read_table_stream,
)
from firmlake.streaming.lookup import BucketedTable, Touched
from firmlake.streaming.silver import CompanyUpsert, PartnerDecode
from tests.support.brute_force import gold_of
from tests.support.build import (
    companies,
    company,
    file_row,
    bronze_rows,
    parse_utc_timestamp,
    partner,
    partners,
    table,
    make_zip,
)
from tests.support.compare import assert_rows, metric_total
from tests.support.registers import make_edge_case_tables

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def feed(spark, tmp_path):
    def process_increments(job, schema, *increments):
        source_path = str(tmp_path / "inbox")
        for rows in increments:
            table(spark, schema, rows).coalesce(2).write.mode("append").parquet(
                source_path
            )
            delete_last_commit(job)
            job.catch_up(read_table_stream(spark, source_path, schema))
        return job.read()

    return process_increments


def delete_last_commit(job):
    """Simulate a crash between writing a micro-batch's output and its checkpoint commit."""
    commits_dir = Path(job.root, "progress", "commits")
    for last_commit in sorted(commits_dir.glob("[0-9]"))[-1:]:
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_ingests_archives_exactly_once_including_late_arrivals(feed, lake):
    valid_file = file_row("socios1.zip", make_zip("a\n\nb"), "2025-06-02 00:30")
    # The corrupt archive is synthetic test data.
    corrupt_file = file_row("socios2.zip", b"", "2025-06-02 23:30")
    late_files = [
        file_row("empresas.zip", make_zip(), "2020-01-01"),
        file_row("other.zip", make_zip("c")),
    ]
    job = ArchiveIngest(lake, "live")
    totals_df = feed(
        job,
        schemas.LANDING_FILES_SCHEMA,
        [valid_file, corrupt_file],
        [*late_files, valid_file, corrupt_file],
    )
    assert_rows(
        totals_df,
        [("socio", "2025-06-02", 1, 1, 3), ("empresas", "2020-01-01", 1, 0, 0)],
    )
    assert_rows(
        lake.bronze.read().select("line_no", "line"), [(1, "a"), (2, ""), (3, "b")]
    )


def test_ingests_archives_from_landing_stream(spark, lake, landing):
    job = ArchiveIngest(lake, "live")
    for name, day in [("Socios 1+%.zip", "2025-06-02"), ("Socios2.zip", "2020-01-01")]:
        (landing / name).write_bytes(make_zip("a\nb"))
        os.utime(landing / name, (parse_utc_timestamp(day).timestamp(),) * 2)
        job.catch_up(read_landing_stream(spark, str(landing)))
    assert_rows(
        job.read(), [("socio", day, 1, 0, 2) for day in ("2020-01-01", "2025-06-02")]
    )


def test_landing_stream_quarantines_empty_archive_and_ingests_replacement(
    spark, lake, landing
):
    job = ArchiveIngest(lake, "live")
    (landing / "_socios.zip").touch()
    for _ in range(2):
        job.catch_up(read_landing_stream(spark, str(landing)))
    assert_rows(
        lake.quarantine.read().select("file_path", "file_size"), [("_socios.zip", 0)]
    )
    (landing / "_socios.zip").write_bytes(make_zip("a\nb"))
    job.catch_up(read_landing_stream(spark, str(landing)))
    assert lake.bronze.read().count() == 2


def test_refresh_after_streaming_ingest_publishes_full_delivery(
    spark, feed, lake, landing
):
    def make_archive_row(name, *records, modified_at="2025-06-01"):
        return file_row(name, make_zip("\n".join(["header", *records])), modified_at)

    first_batch = [
        make_archive_row("empresas.zip", "1"),
        make_archive_row("socios1.zip", "1;2;A"),
        make_archive_row("socios2.zip", "1;2;X"),
    ]
    second_batch = [
        make_archive_row("socios3.zip", "1;2;C"),
        make_archive_row("socios2.zip", "1;2;B", modified_at="2025-06-02"),
    ]
    feed(
        ArchiveIngest(lake, "june"),
        schemas.LANDING_FILES_SCHEMA,
        first_batch,
        second_batch,
    )
    refresh(spark, str(landing), lake.root, "20250701_000000")
    assert_rows(spark.table("socio").select("nome_socio"), ["A", "B", "C"])


def test_late_file_merges_two_sessions(spark, feed, tmp_path):
    def parse_time(time):
        return parse_utc_timestamp(f"2025-06-02 {time}")

    def make_event(time, name="socios.zip"):
        return name, 10, parse_time(time)

    job = DeliverySessions(spark, str(tmp_path / "job"))
    times = ["10:00:00", "10:30:00", "12:30:00", "13:30:01"]
    assert feed(job, schemas.FILE_IDENTITY_SCHEMA, map(make_event, times)).count() == 3
    late_events = [
        make_event("11:30:00"),
        make_event("10:10:00"),
        make_event("13:00:00", "empresas.zip"),
    ]
    assert_rows(
        feed(
            job,
            schemas.FILE_IDENTITY_SCHEMA,
            [*late_events, make_event("13:00:00", "socios.csv")],
        ),
        [
            ("socio", parse_time("10:00:00"), parse_time("12:30:00"), 5, 50),
            ("socio", parse_time("13:30:01"), parse_time("13:30:01"), 1, 10),
            ("empresas", parse_time("13:00:00"), parse_time("13:00:00"), 1, 10),
        ],
    )


def test_decodes_each_partner_line_exactly_once(spark, feed, tmp_path):
    partner_lines = bronze_rows(
        "a", "socio", "1", ["header", "1;2;ANA;;49", "1;2;ANA;;49", " ", "2;x;;;", "3"]
    )
    company_lines = bronze_rows("b", "empresas", "1", ["header", "1;ACME"])
    job = PartnerDecode(spark, str(tmp_path / "job"))
    assert_rows(
        feed(
            job,
            schemas.BRONZE_SCHEMA,
            company_lines,
            partner_lines[2:],
            partner_lines[:2],
        ),
        [
            ("1", "a", 2, "1", 2, "ANA", None, "49", False),
            ("1", "a", 3, "1", 2, "ANA", None, "49", False),
            ("1", "a", 5, "2", None, None, None, None, True),
            ("1", "a", 6, "3", None, None, None, None, True),
        ],
    )


def test_late_batch_does_not_overwrite_newer_records(spark, feed, tmp_path):
    latest_df = feed(
        CompanyUpsert(spark, str(tmp_path / "job")),
        schemas.COMPANY_VERSIONS_SCHEMA,
        [(*company("1", None), "3"), (*company("2", "01"), "2"), (*company(None), "2")],
        [(*company("1", "05"), "1"), (*company("2", "05"), "2")],
        [(*company("1", "03"), "2"), (*company("2", "03"), "2")],
    )
    assert_rows(
        latest_df, [(*company("1", None), "1", "3"), (*company("2", "05"), "2", "2")]
    )


def test_streaming_gold_matches_batch_profile_after_each_increment(
    spark, feed, tmp_path
):
    tables = make_edge_case_tables()
    rows = random.Random(0).sample(tables["socios"], 360)
    job = GoldProfile(str(tmp_path / "job"), companies(spark, tables["empresas"]))
    for end in (120, 240, 360):
        gold_df = feed(job, schemas.PARTNER_SCHEMA, rows[end - 120 : end])
        assert_rows(gold_df, gold_of(tables["empresas"], rows[:end]))


def test_new_partner_of_target_company_triggers_one_alert(spark, feed, tmp_path):
    existing_partners = [
        partner(key, document=document) for key in "12" for document in ("OLD", None)
    ]
    job = NewPartnershipAlerts(
        str(tmp_path / "job"),
        companies(
            spark, [company("1"), company("1", "05"), company("2", "01"), company("3")]
        ),
        partners(spark, [*existing_partners, partner("3")]),
    )
    records = ["1;2;A;FIRST LINE", "1;2;A;NEW", "1;2;B;NEW", "1;2;C;OLD", "1;2;D;"]
    records += ["2;2;E;WRONG SIZE", "3;2;F;TOO FEW PARTNERS"]
    alerts_df = feed(
        job,
        schemas.BRONZE_SCHEMA,
        bronze_rows("a", "socio", "1", records),
        bronze_rows("a", "socio", "2", [*records, "1;2;G;NEWER"]),
    )
    assert_rows(alerts_df, [("1", "NEW", 2), ("1", "NEWER", 2)])


def test_small_increment_does_not_shuffle_static_tables(spark, tmp_path):
    keys = [str(n) for n in range(3_000)]
    companies_df = companies(spark, map(company, keys))
    partners_df = partners(
        spark, [partner(key, document=document) for key in keys for document in "AB"]
    )
    incoming_df = partners(spark, [partner("7", document="NEW")] * 2)

    gold_job = GoldProfile(str(tmp_path / "gold"), companies_df)
    profiles_df = gold_job.profiles(materialize(summarize_partners(incoming_df)))
    alerts_job = NewPartnershipAlerts(
        str(tmp_path / "alerts"), companies_df, partners_df
    )
    alerts_df = alerts_job.alerts_for(
        incoming_df.select("cnpj", "documento_socio").limit(1), "0"
    )
    for result_df, expected in [
        (profiles_df, ("7", 2, False, True)),
        (alerts_df, ("7", "NEW", 2)),
    ]:
        assert result_df.collect() == [expected]
        assert 0 < metric_total(result_df, "shuffleRecordsWritten") < 20


def test_lookup_reads_only_matching_buckets(spark):
    companies_df = companies(spark, [company(str(n)) for n in range(300)])
    lookup_keys = Touched.by(companies_df.filter("cnpj = '7'"))
    matched_df = BucketedTable(companies_df, companies_df, bucket_bytes=4_000).rows_of(
        lookup_keys
    )
    assert matched_df.collect() == [company("7")]
    assert metric_total(matched_df, "numFiles") == 1 < len(matched_df.inputFiles())


def test_increment_avoids_full_scan_of_previous_alerts(spark, tmp_path):
    keys = [str(n) for n in range(3_000)]
    partners_df = partners(
        spark, [partner(key, document=document) for key in keys for document in "AB"]
    )
    job = NewPartnershipAlerts(
        str(tmp_path / "job"),
        companies(spark, map(company, keys)),
        partners_df,
        compact_after=1,
    )
    incoming_df = partners_df.selectExpr("cnpj", "'NEW' AS documento_socio")
    job.apply(incoming_df, 0)
    previous_alerts_df = job.raised_before(
        format_micro_batch_id(1), Touched.by(companies(spark, [company("7")]))
    )
    assert previous_alerts_df.collect() == [("7", "NEW")]
    assert metric_total(previous_alerts_df, "numOutputRows") < len(keys)
    job.apply(incoming_df, 1)
    assert job.read().count() == len(keys)


def test_job_does_not_modify_session_config(spark, feed, tmp_path, monkeypatch):
    with monkeypatch.context() as patches:
        patches.setattr(spark.conf, "set", None)
        job = DeliverySessions(spark, str(tmp_path / "job"))
        feed(
            job,
            schemas.FILE_IDENTITY_SCHEMA,
            [("socios.zip", 1, parse_utc_timestamp("2025-06-02"))],
        )
    assert (
        len(list(Path(job.root).glob("progress/state/0/[0-9]*")))
        == job.state_partitions
    )


def test_query_stays_active_with_processing_time_trigger(spark, tmp_path):
    source_path = str(tmp_path / "inbox")
    table(spark, schemas.COMPANY_VERSIONS_SCHEMA, [(*company("1"), "1")]).write.parquet(
        source_path
    )
    job = CompanyUpsert(spark, str(tmp_path / "job"))
    query = job.start(
        read_table_stream(spark, source_path, schemas.COMPANY_VERSIONS_SCHEMA),
        "100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert query.isActive and job.read().count() == 1
    finally:
        query.stop()
