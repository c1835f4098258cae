from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, FloatType, IntegerType

from firmlake.functions.fields import strict_cast
from firmlake.quality.bronze_audit import damaged_lines
from firmlake.schemas import (
    COMPANY_SCHEMA,
    COMPANY_EXACT_CAPITAL_SCHEMA,
    LINEAGE_COLUMNS,
    PARTNER_SCHEMA,
)
from firmlake.sources.delimited import (
    decode,
    decode_with_diagnostics,
    is_record,
    read_csv,
)
from firmlake.sources.register import read_table
from tests.support import build
from tests.support.brute_force import parse_integer
from tests.support.build import table
from tests.support.compare import (
    assert_rows,
    max_codegen_method_size,
    get_physical_plan,
)

# Synthetic lines, some deliberately malformed, mapped to their expected rows.
RECORDS = {
    '"00000002";"A; B";"2062";"05";"10.5";"03"': (
        "00000002",
        "A; B",
        2062,
        5,
        10.5,
        "03",
    ),
    "3;C;x;2.0;1000,50; 03": ("3", "C", None, None, None, " 03"),
    "4;D;1;2;16777217;01;extra": ("4", "D", 1, 2, 16777216.0, "01"),
    "5;E": ("5", "E", None, None, None, None),
    '#6;"";;;;  ': ("#6", None, None, None, None, "  "),
    r'7;"THE \"F\" LTDA"': ("7", 'THE "F" LTDA', None, None, None, None),
    ";": (None,) * 6,
}


def create_numbered_lines_df(spark, lines):
    return table(spark, "line_no BIGINT, line STRING", enumerate(lines, 1))


def test_read_csv_and_decode_return_same_rows(spark, tmp_path):
    lines = ["1;A FIRST LINE THAT HOLDS DATA;1;1;1;03", "", *RECORDS, "   "]
    (tmp_path / "companies.csv").write_text("\n".join(lines))
    assert_rows(
        read_csv(spark, str(tmp_path / "companies.csv"), COMPANY_SCHEMA),
        RECORDS.values(),
    )
    assert_rows(
        decode(
            create_numbered_lines_df(spark, lines).filter(is_record()), COMPANY_SCHEMA
        ),
        RECORDS.values(),
    )


def test_drops_only_first_line_of_multi_split_file(spark, tmp_path):
    line_endings = ["\n", "\r\n", "\r"]
    path = tmp_path / "socio_[1]*.csv"
    path.write_text(
        "\n" + "".join(f"{n};2;ANA{line_endings[n % 3]}" for n in range(400)),
        newline="",
    )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.files.openCostInBytes": "0",
    }
    with build.settings(spark, small_split_conf):
        keys_df = read_csv(spark, str(path), PARTNER_SCHEMA).select("cnpj")
        assert_rows(keys_df, [(str(n),) for n in range(400)])


@pytest.mark.parametrize(
    ("encoding", "name"), [("UTF-8", "A��O"), ("ISO-8859-1", "AÇÃO")]
)
def test_reads_headerless_csv_with_given_encoding(spark, tmp_path, encoding, name):
    (tmp_path / "partners.csv").write_bytes("1;2;AÇÃO;;49".encode("iso-8859-1"))
    partners_df = read_csv(
        spark,
        str(tmp_path / "partners.csv"),
        PARTNER_SCHEMA,
        header=False,
        encoding=encoding,
    )
    assert_rows(partners_df, [("1", 2, name, None, "49")])


@pytest.mark.parametrize(
    ("data_type", "valid", "invalid"),
    [
        (
            IntegerType(),
            {"05": 5, "+3": 3, "-2147483648": -(2**31), "0" * 20 + "7": 7},
            ["x", "2.0", " 2", "2\n", "2147483648", "-", "1e1", "٢"],
        ),
        (
            FloatType(),
            {"1.5": 1.5, "-.5": -0.5, "2.": 2.0, "1e3": 1000.0, "16777217": 16777216.0},
            ["1,5", "1.000,50", "n/d", "NaN", "Infinity", "1f", " 1", ".", "0x10"],
        ),
        (
            DecimalType(18, 2),
            {
                **dict.fromkeys(
                    ["1000.50", "1000,50", "1.000,50", "1000,5"], Decimal("1000.50")
                ),
                "-1.234.567,89": Decimal("-1234567.89"),
                "16777217": Decimal(16777217),
                "9" * 16: Decimal("9" * 16),
            },
            [
                "1.000",
                "1,000",
                "10.00,50",
                "1.000.000",
                "+1",
                "1,",
                ",5",
                "1" + "0" * 16,
                "1e3",
            ],
        ),
    ],
    ids=["integer", "float", "amount"],
)
def test_strict_cast_parses_valid_numbers_and_nulls_invalid_ones(
    spark, data_type, valid, invalid
):
    expected = valid | dict.fromkeys(invalid)
    fields_df = table(spark, "field STRING", [(field,) for field in expected])
    assert_rows(
        fields_df.select("field", strict_cast(F.col("field"), data_type)),
        expected.items(),
    )


FIELDS = st.tuples(st.text("12-x;,# \t'É\U0001f600", max_size=4), st.booleans())


@settings(max_examples=15, deadline=None, database=None)
@given(
    records=st.lists(st.lists(FIELDS, min_size=1, max_size=7), min_size=20, max_size=40)
)
def test_arbitrary_fields_round_trip(spark, records):
    lines, expected = [], []
    for line_no, record in enumerate(records, 1):
        serialized_fields = [
            f'"{text}"' if quoted or ";" in text else text for text, quoted in record
        ]
        lines.append(";".join(serialized_fields))
        key, partner_type, *rest = ([text or None for text, _ in record] + [None] * 5)[
            :5
        ]
        cast_failed = partner_type is not None and parse_integer(partner_type) is None
        diagnostics = len(record), int(cast_failed), cast_failed or len(record) != 5
        if lines[-1].strip(" "):
            expected.append(
                (line_no, key, parse_integer(partner_type), *rest, *diagnostics)
            )
    records = create_numbered_lines_df(spark, lines).filter(is_record(header=False))
    assert_rows(
        decode_with_diagnostics(records, PARTNER_SCHEMA, keep=["line_no"]), expected
    )


def test_malformed_lines_are_flagged_without_raising(spark):
    # Synthetic input: unbalanced quotes, backslashes, and extreme field counts and lengths.
    lines = [
        '1;"',
        '1;a"b;"c"d";\\',
        '1;"\\";x',
        "1" + ";" * 50_000,
        '1;"' + "x" * 1_000_000,
    ]
    decoded_df = decode_with_diagnostics(
        create_numbered_lines_df(spark, lines), PARTNER_SCHEMA
    )
    assert_rows(decoded_df.select("cnpj", "is_damaged"), [("1", True)] * len(lines))


def test_codegen_methods_stay_under_jit_size_limit(spark, awkward_register):
    """The JVM does not JIT-compile methods over 8,000 bytes, so they run several times slower."""
    bronze_df = read_table(spark, awkward_register, "bronze_lines")
    for result_df in (
        decode(bronze_df, COMPANY_EXACT_CAPITAL_SCHEMA, keep=LINEAGE_COLUMNS),
        damaged_lines(bronze_df),
    ):
        assert max_codegen_method_size(result_df) < 8_000


def test_filter_on_decoded_column_does_not_repeat_parsing(spark):
    lines_df = spark.range(3).selectExpr("string(id) AS line")
    assert (
        get_physical_plan(decode(lines_df, PARTNER_SCHEMA).filter("cnpj = '1'")).count(
            "regexp_extract_all"
        )
        == 1
    )
