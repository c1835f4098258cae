"""Column expressions for decoding, matching and normalizing text."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"


def decode_bytes(data: Column, encoding: str) -> Column:
    """Decode a binary column to a string. For UTF-8, invalid bytes become U+FFFD."""
    return (
        F.make_valid_utf8(data.cast("string"))
        if encoding == UTF_8
        else F.decode(data, encoding)
    )


def matches(text: Column, pattern: str) -> Column:
    """Check for a full regex match; false for null. Unlike ``$``, allows no trailing newline."""
    return F.coalesce(text.rlike(rf"\A(?:{pattern})\z"), F.lit(False))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return text.isNull() | (F.ltrim(text) == "")


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a single leading byte order mark (BOM)."""
    return F.regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", "")


def normalize_name(name: Column) -> Column:
    """Uppercase and trim a name, and collapse repeated spaces."""
    return F.regexp_replace(F.trim(F.upper(name)), " {2,}", " ")


def strip_accents(text: Column) -> Column:
    """Remove accents by applying NFD normalization and dropping nonspacing marks.

    Spark has no built-in Unicode normalization, so that step uses Arrow's native kernel.
    """

    @F.arrow_udf("string")
    def decompose(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    return F.regexp_replace(decompose(text), r"\p{Mn}+", "")


def with_unaccented_column(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add a column using :func:`strip_accents`. ASCII rows, the common case, stay in the JVM."""
    is_ascii = F.length(input_col).eqNullSafe(F.octet_length(input_col))
    non_ascii_df = df.filter(~is_ascii).withColumn(
        output_col, strip_accents(F.col(input_col))
    )
    return (
        df.filter(is_ascii).withColumn(output_col, F.col(input_col)).union(non_ascii_df)
    )


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams (three consecutive code points) in the text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))
