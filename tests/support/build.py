"""Builders for small datasets defined inline in tests."""

import io
import zipfile
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql.types import StructType

from firmlake import schemas
from firmlake.sources.literals import create_literal_df

COMPANY_HEADER = ";".join(schemas.COMPANY_SCHEMA.names)
PARTNER_HEADER = ";".join(schemas.PARTNER_SCHEMA.names)


def table(spark, schema, rows):
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return create_literal_df(spark, rows, schema)


def company(cnpj, size="03", capital=1000.0, name="ACME LTDA", form=2062, role=49):
    return cnpj, name, form, role, capital, size


def partner(cnpj, role="49", name="ANA", document="***000001**", kind=2):
    return cnpj, kind, name, document, role


def ownership_row(owner_id, owned_id):
    """Build a partner row listing company ``owner_id`` as an owner of company ``owned_id``."""
    return partner(
        f"{owned_id:08d}", "22", f"HOLDING {owner_id}", f"{owner_id:08d}000100", kind=1
    )


def companies(spark, rows):
    return table(spark, schemas.COMPANY_SCHEMA, rows)


def partners(spark, rows):
    return table(spark, schemas.PARTNER_SCHEMA, rows)


def parse_utc_timestamp(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def bronze_rows(name, category, batch_id, lines, timestamp="2025-01-01"):
    """Build the Bronze rows for one file."""
    return [
        (name, category, batch_id, parse_utc_timestamp(timestamp), n, line)
        for n, line in enumerate(lines, 1)
    ]


def make_zip(*members, compression=zipfile.ZIP_DEFLATED):
    """Build a ZIP archive from member contents or (name, content) pairs."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for index, member in enumerate(members):
            archive.writestr(
                *(member if isinstance(member, tuple) else (f"{index}.csv", member))
            )
    return buffer.getvalue()


def make_zip_with_bad_checksum(*members):
    """Build a ZIP archive and deliberately corrupt the final bytes of its last member."""
    zip_bytes = make_zip(
        *members[:-1], members[-1] + "INTACT", compression=zipfile.ZIP_STORED
    )
    return zip_bytes.replace(b"INTACT", b"BROKEN")


def file_row(name, content, timestamp="2025-01-01"):
    return name, len(content), parse_utc_timestamp(timestamp), content


def create_landing_files_df(spark, contents):
    """Create a landing files DataFrame from a mapping of file names to contents."""
    return table(
        spark,
        schemas.LANDING_FILES_SCHEMA,
        [file_row(*file) for file in contents.items()],
    )


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
