"""All corrupt archives in these tests are synthetic."""

import random
import zipfile

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmlake.errors import MissingDataError
from firmlake.plans.bronze import (
    archive_extract,
    archive_extract_all_members,
    archive_quarantine,
)
from firmlake.plans.silver import partner_scan_mixed_encoding
from firmlake.schemas import LEDGER_SCHEMA
from firmlake.sources import unzip
from firmlake.sources.archives import (
    DETECT_ENCODING,
    repartition_by_file_size,
    unpack_archives,
    verify_archives,
)
from firmlake.sources.landing import (
    to_arrow_uri,
    filter_delivery_archives,
    get_ledger_states,
    list_folder,
)
from tests.support.brute_force import (
    parse_integer,
    read_delivery_archives,
    split_fields,
    split_lines,
    read_zip_members,
)
from tests.support.build import (
    create_landing_files_df,
    parse_utc_timestamp,
    table,
    make_zip_with_bad_checksum,
    make_zip,
)
from tests.support.compare import assert_rows, get_physical_plan
from tests.support.registers import read_rows


@pytest.fixture(params=["sample_register", "awkward_register"])
def register(request):
    return request.getfixturevalue(request.param)


def unzip_one(**source):
    batch = pa.RecordBatch.from_pylist([{"file_path": "a.zip", **source}])
    output = unzip.unzip_batches(iter([batch]), all_members=False, with_text=True)
    return [row for batch in output for row in batch.to_pylist()]


def test_discovery_matches_on_file_name_only(spark, tmp_path):
    folder = tmp_path / "socio"
    (folder / "sub").mkdir(parents=True)
    (folder / "socios_folder.zip").mkdir()
    expected = {
        "Empresas0.zip": "empresas",
        "SOCIOS0.ZIP": "socio",
        "empresas_socios.zip": "socio",
        "_socios [1]: 100%.zip": "socio",
    }
    for name in [*expected, "empresa.zip", "other.zip", "socios.csv", "sub/socios.zip"]:
        (folder / name).touch()
    archives_df = filter_delivery_archives(list_folder(spark, str(folder)))
    assert_rows(archives_df.select("file_path", "category"), expected.items())
    assert_rows(
        verify_archives(archives_df).select("outcome"), [("broken",)] * len(expected)
    )


def test_empty_folder_lists_no_files_and_missing_folder_raises(spark, landing):
    assert list_folder(spark, str(landing)).isEmpty()
    with pytest.raises(MissingDataError):
        list_folder(spark, str(landing / "missing"))


def test_converts_spark_paths_to_arrow_uris():
    assert (
        to_arrow_uri("file:/data/in") == to_arrow_uri("file:///data/in") == "/data/in"
    )
    assert to_arrow_uri("s3a://bucket/in") == "s3://bucket/in"
    assert to_arrow_uri("hdfs://host/in") == "hdfs://host/in"


def test_largest_archives_go_to_separate_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    sizes = [10**10 + n for n in range(parallelism)] + list(range(200))
    listing_df = table(
        spark, "file_path STRING, file_size BIGINT", [(str(n), n) for n in sizes]
    )
    assignments = (
        repartition_by_file_size(listing_df)
        .selectExpr("file_size", "spark_partition_id()")
        .collect()
    )
    assert len(assignments) == len(sizes)
    assert (
        len({partition_id for size, partition_id in assignments if size >= 10**10})
        == parallelism
    )


def test_partition_count_scales_with_delivery_size(spark):
    listing_df = spark.range(512).selectExpr(
        "string(id) AS file_path", f"{2**24}L AS file_size"
    )
    partition_counts_df = (
        repartition_by_file_size(listing_df)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert_rows(partition_counts_df.select("count"), [(8,)] * 64)


def test_ledger_states(spark):
    listing_df = create_landing_files_df(
        spark, dict.fromkeys(["socios1.zip", "socios2.zip", "socios3.zip"], b"123")
    )
    modified_at = parse_utc_timestamp("2025-01-01")
    entries = [
        ("socios1.zip", 3),
        ("socios1.zip", 3),
        ("socios1.zip", 2),
        ("socios2.zip", 4),
    ]
    entries += [("SOCIOS3.zip", 3), ("socios4.zip", 3)]
    ledger_df = table(
        spark, LEDGER_SCHEMA, [(*entry, modified_at, "1") for entry in entries]
    )
    assert_rows(
        get_ledger_states(listing_df, ledger_df).select("file_path", "ledger_state"),
        [
            ("socios1.zip", "processed"),
            ("socios2.zip", "changed"),
            ("socios3.zip", "new"),
        ],
    )


@settings(max_examples=300, deadline=None, database=None)
@given(text=st.text("a\r\n\x85\x0b", max_size=30), block_bytes=st.integers(1, 6))
def test_lines_are_preserved_across_block_boundaries(text, block_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(unzip, "BLOCK_BYTES", block_bytes)
        *blocks, report = unzip_one(file_bytes=make_zip(text.encode()))
    lines = []
    for block in blocks:
        assert block["lines_before"] == len(lines)
        lines += block["text"].decode().split("\n")
    assert lines == split_lines(text)
    assert report["line_count"] == len(lines)


@pytest.mark.parametrize(
    "compression",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_corruption_at_any_offset_is_reported_without_raising(tmp_path, compression):
    text = "\n".join(f"{number};SOME TEXT" for number in range(20))
    valid_zip = make_zip(text, compression=compression)
    truncated = [
        part
        for offset in range(len(valid_zip))
        for part in (valid_zip[:offset], valid_zip[offset:])
    ]
    bit_flipped = [
        valid_zip[:offset] + bytes([valid_zip[offset] ^ mask]) + valid_zip[offset + 1 :]
        for offset in range(len(valid_zip))
        for mask in (0x01, 0x08, 0xFF)
    ]
    for content in truncated + bit_flipped:
        (tmp_path / "a.zip").write_bytes(content)
        *blocks, report = unzip_one(folder_uri=str(tmp_path))
        assert report["outcome"] == unzip_one(file_bytes=content)[-1]["outcome"]
        if report["outcome"] == "ok":
            assert b"\n".join(block["text"] for block in blocks).decode() == text


def test_empty_archive_on_disk_reports_no_member(tmp_path):
    (tmp_path / "a.zip").write_bytes(make_zip())
    assert [row["outcome"] for row in unzip_one(folder_uri=str(tmp_path))] == [
        "no_member"
    ]


def test_storage_error_raises_instead_of_reporting_corruption(tmp_path):
    with pytest.raises(OSError):
        unzip_one(folder_uri=str(tmp_path))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_late_checksum_error_discards_all_lines_of_large_archive(spark):
    rng = random.Random(0)
    lines = [f"{number};{'É' * rng.randrange(200)}" for number in range(50_000)]
    text = "\r\n".join(lines)
    archives_df = create_landing_files_df(
        spark,
        {
            "socios1.zip": make_zip(text),
            "socios2.zip": make_zip_with_bad_checksum(text),
        },
    )
    unpacked = unpack_archives(filter_delivery_archives(archives_df))
    assert (unpacked.sound, unpacked.broken) == (1, 1)
    assert_rows(unpacked.lines().select("line_no", "line"), enumerate(lines, 1))
    assert "hashpartitioning" not in get_physical_plan(unpacked.lines())


def test_trailing_non_utf8_byte_decodes_whole_member_as_latin1(spark):
    content = "É\n".encode() + b"filler\n" * 20_000 + "É".encode("iso-8859-1")
    lines_df = unpack_archives(
        filter_delivery_archives(
            create_landing_files_df(spark, {"socios.zip": make_zip(content)})
        )
    ).lines(DETECT_ENCODING)
    assert_rows(
        lines_df.filter("line != 'filler'").select("line", "source_encoding"),
        [("Ã\x89", "ISO-8859-1"), ("É", "ISO-8859-1")],
    )


def test_extracts_first_member_of_each_archive(spark, register):
    expected = [
        (
            archive["file_path"],
            archive["category"],
            read_zip_members(archive["file_bytes"], 1)[0][0],
            line_no,
            line,
        )
        for archive in read_delivery_archives(read_rows(register, "landing_files"))
        for line_no, line in enumerate(archive["lines"] or [], 1)
    ]
    assert_rows(archive_extract(spark, register), expected)


def test_extracts_all_members(spark, register):
    expected = [
        (archive["file_path"], archive["category"], member_no, name, line_no, line)
        for archive in read_delivery_archives(read_rows(register, "landing_files"))
        for member_no, (name, content) in enumerate(
            read_zip_members(archive["file_bytes"]) or [], 1
        )
        for line_no, line in enumerate(split_lines(content.decode(errors="replace")), 1)
    ]
    assert_rows(archive_extract_all_members(spark, register), expected)


def test_verification_reports(spark, register):
    expected = []
    for archive in read_delivery_archives(read_rows(register, "landing_files")):
        members = read_zip_members(archive["file_bytes"], limit=1)
        if members:
            entries = zipfile.ZipFile(pa.BufferReader(archive["file_bytes"])).infolist()
            extra_member_count = sum(not entry.is_dir() for entry in entries) - 1
            report = (
                "ok",
                members[0][0],
                len(members[0][1]),
                len(archive["lines"]),
                extra_member_count,
                False,
            )
        else:
            report = (
                "broken" if members is None else "no_member",
                *[None] * 4,
                members is None,
            )
        expected.append((archive["file_path"], archive["category"], *report))
    reports_df = archive_quarantine(spark, register)
    assert_rows(
        reports_df.withColumn("error_text", reports_df.error_text.isNotNull()), expected
    )


def test_mixed_encodings(spark, register):
    expected = []
    for archive in read_delivery_archives(read_rows(register, "landing_files")):
        if archive["category"] != "socio" or not archive["lines"]:
            continue
        ((_, content),) = read_zip_members(archive["file_bytes"], limit=1)
        try:
            text, encoding = content.decode("utf-8-sig"), "UTF-8"
        except UnicodeDecodeError:
            text, encoding = content.decode("iso-8859-1"), "ISO-8859-1"
        for line_no, line in enumerate(split_lines(text), 1):
            key, partner_type, *rest = split_fields(line, 5)
            if line.strip(" ") and not (line_no == 1 and (key or "").lower() == "cnpj"):
                lineage = archive["file_path"], line_no, encoding
                expected.append((*lineage, key, parse_integer(partner_type), *rest))
    assert_rows(partner_scan_mixed_encoding(spark, register), expected)
