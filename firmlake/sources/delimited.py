"""Parse semicolon-delimited text into typed records.

Fields are mapped by position and never trimmed; a double-quoted field may contain semicolons.
Parsing is permissive: short records are padded with nulls, extra fields are dropped, and empty
fields and unparseable numbers become null. No record is ever rejected.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from firmlake.functions.fields import strict_cast
from firmlake.functions.text import UTF_8, decode_bytes, is_blank, strip_byte_order_mark
from firmlake.schemas import LINEAGE_COLUMNS
from firmlake.sources.scratch import materialize

# The low bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROW_IN_TASK_BITS = 33

_FIELDS_BY_PATTERN = """regexp_extract_all(line || ';', '("[^"]*+"|[^;]*+);', 1)"""


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    header: bool = True,
    encoding: str = UTF_8,
) -> DataFrame:
    """Read a standalone text file in parallel, with the same parsing rules as Bronze lines.

    With ``header``, the first line is dropped even if it is blank. Spark's CSV reader would skip
    past a blank line to find the header.
    """
    escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
    is_partition_start = F.monotonically_increasing_id() % 2**_ROW_IN_TASK_BITS == 0
    lines = spark.read.text(escaped_path).select(
        decode_bytes(F.col("value").cast("binary"), encoding).alias("line"),
        (is_partition_start & (F.col("_metadata.file_block_start") == 0)).alias(
            "is_first"
        ),
    )
    return decode(
        lines.filter(is_record(header=False) & ~(F.col("is_first") & header)), schema
    )


def is_record(header: bool = True) -> Column:
    """Return a predicate matching non-blank lines, excluding line 1 if ``header`` is set."""
    has_text = ~is_blank(F.col("line"))
    return (F.col("line_no") != 1) & has_text if header else has_text


def record_lines(
    bronze: DataFrame, category: str, batch_id: str | None = None, header: bool = True
) -> DataFrame:
    """Filter Bronze to the record lines of a category, optionally for a single batch."""
    lines = bronze.filter((F.col("category") == category) & is_record(header))
    return lines if batch_id is None else lines.filter(F.col("batch_id") == batch_id)


def decode(lines: DataFrame, schema: StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each ``line`` into a typed row: the ``keep`` columns, then the ``schema`` columns."""
    return _split_fields(lines, schema, keep).select(*keep, *_typed_columns(schema))


def decode_with_diagnostics(
    lines: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse lines like :func:`decode` and report the errors that it silently tolerates.

    Adds ``field_count``, ``bad_numbers`` (the count of non-empty numeric fields that became null)
    and ``is_damaged`` (a number failed to parse, or the record was padded or truncated).
    """
    cast_failures = [
        (
            F.col(field.name).isNotNull()
            & strict_cast(F.col(field.name), field.dataType).isNull()
        )
        for field in schema
        if isinstance(field.dataType, NumericType)
    ]
    failure_count = sum((failed.cast("int") for failed in cast_failures), F.lit(0))
    return (
        _split_fields(lines, schema, keep)
        .select(
            *keep,
            *_typed_columns(schema),
            "field_count",
            failure_count.alias("bad_numbers"),
        )
        .withColumn(
            "is_damaged", F.expr(f"field_count != {len(schema)} OR bad_numbers > 0")
        )
    )


def parse_header_names(line: Column) -> Column:
    """Split a header line into lowercase column names, removing quotes and any byte order mark."""
    return F.split(F.lower(F.translate(strip_byte_order_mark(line), '"', "")), ";")


def decode_by_header(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse all Bronze lines of one category into typed records with lineage columns.

    A file's first line counts as a header only if it names each column exactly once, in which case
    fields are mapped by name. Otherwise they are mapped by position and the first line is a record.
    """
    file_keys = ["batch_id", "archive_name"]
    is_first = F.col("line_no") == 1
    headers = materialize(
        lines.filter(is_first)
        .select(*file_keys, parse_header_names(F.col("line")).alias("header"))
        .filter(F.sort_array("header") == F.lit(sorted(schema.names)))
    )
    records = lines.filter(is_record(header=False)).join(headers, file_keys, "left")
    fields = _split_fields(
        records.filter(~is_first | F.isnull("header")),
        schema,
        [*LINEAGE_COLUMNS, "header"],
    )
    fields_array = f"array({', '.join(schema.names)})"
    remap_exprs = [
        f"""IF(header IS NULL, {name},
               element_at({fields_array}, int(array_position(header, '{name}')))) AS {name}"""
        for name in schema.names
    ]
    return fields.selectExpr(*LINEAGE_COLUMNS, *remap_exprs).select(
        *LINEAGE_COLUMNS, *_typed_columns(schema)
    )


def _split_fields(
    lines: DataFrame, schema: StructType, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns, ``field_count`` and each schema field as an unquoted string.

    Nearly every line can be split on all its semicolons; only the rest need the slower regex.
    This is faster than ``from_csv``, which also fails the job on a line with very many fields.
    """
    split_inside_quotes = " OR ".join(
        f"""startswith({token}, '"') AND NOT {_is_quoted(token)}"""
        for token in (f"get(pieces, {position})" for position in range(len(schema)))
    )
    fields_expr = f"IF(size(pieces) > {len(schema)} OR {split_inside_quotes}, {_FIELDS_BY_PATTERN}, pieces)"
    column_exprs = [
        f"get(fields, {position}) AS {name}"
        for position, name in enumerate(schema.names)
    ]
    unquote_exprs = ", ".join(f"{_unquote(name)} AS {name}" for name in schema.names)
    return (
        lines.selectExpr("*", "split(line, ';') AS pieces")
        .selectExpr(*keep, f"{fields_expr} AS fields")
        .selectExpr(*keep, "size(fields) AS field_count", *column_exprs)
        # The generator blocks predicate pushdown, so filters cannot re-evaluate the parsing above.
        .selectExpr(*keep, f"inline(array(struct(field_count, {unquote_exprs})))")
    )


def _is_quoted(field: str) -> str:
    return (
        f"""(startswith({field}, '"') AND endswith({field}, '"') AND {field} != '"')"""
    )


def _unquote(field: str) -> str:
    inner_text = f"string(substring(binary({field}), 2, octet_length({field}) - 2))"
    return rf"""CASE WHEN {field} IN ('', '""') THEN NULL
                     WHEN {_is_quoted(field)} THEN replace({inner_text}, r'\"', '"')
                     ELSE {field} END"""


def _typed_columns(schema: StructType) -> list[Column]:
    return [
        strict_cast(F.col(field.name), field.dataType).alias(field.name)
        for field in schema
    ]
