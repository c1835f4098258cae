"""Validation and normalization of company ids (CNPJ) and partner document numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.functions.text import matches

COMPANY_ID_LENGTH = 8


def is_company_id(cnpj: Column) -> Column:
    """Check whether the value is exactly eight ASCII digits."""
    return matches(cnpj, "[0-9]{8}")


def normalize_company_id(cnpj: Column) -> Column:
    """Strip dots and spaces and zero-pad the id. Return null unless 1 to 8 digits remain."""
    digits = F.translate(cnpj, ". ", "")
    return F.when(matches(digits, "[0-9]{1,8}"), F.lpad(digits, COMPANY_ID_LENGTH, "0"))


def is_company_document(document: Column) -> Column:
    """Check whether the value is a corporate partner's document number (14 ASCII digits)."""
    return matches(document, "[0-9]{14}")


def is_person_document(document: Column) -> Column:
    """Check whether the value is a person's masked document number, such as ``***123456**``."""
    return matches(document, r"\*{3}[0-9]{6}\*{2}")


def extract_company_id(document: Column) -> Column:
    """Extract the company id from a corporate partner's document number."""
    return F.substring(document, 1, COMPANY_ID_LENGTH)
