"""Typing of the text fields in a delivered record. A field that does not parse becomes null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, FloatType, IntegerType, StringType

from firmlake.functions.text import matches

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_FLOAT_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DOT_AMOUNT_PATTERN = r"-?[0-9]+(?:\.[0-9]{1,2})?"
_COMMA_AMOUNT_PATTERN = r"-?(?:[0-9]+|[0-9]{1,3}(?:\.[0-9]{3})++),[0-9]{1,2}"


def strict_cast(field: Column, data_type: DataType) -> Column:
    """Read a field as ``data_type``. Stricter than a cast, which also takes ' 5', '1f' or 'NaN'."""
    match data_type:
        case StringType():
            return field
        case IntegerType():
            return F.when(matches(field, _INTEGER_PATTERN), field.try_cast(data_type))
        case FloatType():
            return F.when(matches(field, _FLOAT_PATTERN), field.try_cast(data_type))
        case DecimalType():
            return _normalize_decimal_separator(field).try_cast(data_type)
    raise TypeError(f"records have no {data_type.simpleString()} fields")


def _normalize_decimal_separator(amount: Column) -> Column:
    """'1000.50' for '1000.50', '1000,50' and '1.000,50'; null for the ambiguous '1.000'."""
    return F.when(matches(amount, _DOT_AMOUNT_PATTERN), amount).when(
        matches(amount, _COMMA_AMOUNT_PATTERN), F.translate(amount, ",.", ".")
    )


def finite_or_null(number: Column) -> Column:
    """The number, or null where it is infinite or not a number."""
    return F.when(F.abs(number) < float("inf"), number)
