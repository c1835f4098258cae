"""Table schemas and the company register's code values."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def layout(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build an all-nullable schema from ``base``, overriding or appending ``columns``."""
    types = {field.name: field.dataType for field in base or ()} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Source record fields are mapped to these two schemas by position.
COMPANY_SCHEMA = layout(
    cnpj=StringType(),
    razao_social=StringType(),
    natureza_juridica=IntegerType(),
    qualificacao_responsavel=IntegerType(),
    capital_social=FloatType(),
    cod_porte=StringType(),
)
PARTNER_SCHEMA = layout(
    cnpj=StringType(),
    tipo_socio=IntegerType(),
    nome_socio=StringType(),
    documento_socio=StringType(),
    codigo_qualificacao_socio=StringType(),
)
COMPANY_EXACT_CAPITAL_SCHEMA = layout(COMPANY_SCHEMA, capital_social=DecimalType(18, 2))
COMPANY_VERSIONS_SCHEMA = layout(COMPANY_SCHEMA, batch_id=StringType())
PARTNER_VERSIONS_SCHEMA = layout(PARTNER_SCHEMA, batch_id=StringType())
INSPECTIONS_SCHEMA = layout(
    cnpj=StringType(), inspected_at=TimestampType(), is_shell=BooleanType()
)

GOLD_SCHEMA = layout(
    cnpj=StringType(),
    qtde_socios=LongType(),
    flag_socio_estrangeiro=BooleanType(),
    doc_alvo=BooleanType(),
)

# A file is identified by its path, size and modification time.
FILE_IDENTITY_SCHEMA = layout(
    file_path=StringType(), file_size=LongType(), modified_at=TimestampType()
)
LANDING_FILES_SCHEMA = layout(FILE_IDENTITY_SCHEMA, file_bytes=BinaryType())
LEDGER_SCHEMA = layout(FILE_IDENTITY_SCHEMA, batch_id=StringType())
QUARANTINE_SCHEMA = layout(
    FILE_IDENTITY_SCHEMA,
    category=StringType(),
    error_text=StringType(),
    batch_id=StringType(),
)
BRONZE_SCHEMA = layout(
    archive_name=StringType(),
    category=StringType(),
    batch_id=StringType(),
    ingested_at=TimestampType(),
    line_no=LongType(),
    line=StringType(),
)

# Source file categories and their record schemas.
COMPANY_CATEGORY = "empresas"
PARTNER_CATEGORY = "socio"
RECORD_SCHEMAS = {COMPANY_CATEGORY: COMPANY_SCHEMA, PARTNER_CATEGORY: PARTNER_SCHEMA}

# Column groups shared across jobs.
COMPANY_VALUE_COLUMNS = COMPANY_SCHEMA.names[1:]
PARTNER_KEY_COLUMNS = ["documento_socio", "nome_socio"]
LINEAGE_COLUMNS = ["batch_id", "archive_name", "line_no"]

# Partner type codes (tipo_socio).
CORPORATE_PARTNER = 1
PERSON_PARTNER = 2
FOREIGN_PARTNER = 3

# Company size codes (cod_porte): not stated, then micro, small and larger in ascending order.
SIZE_NOT_STATED = "00"
SIZE_CODES = ("01", "03", "05")
