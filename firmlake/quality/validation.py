"""Row-level validation for Silver: accept valid rows and quarantine the rest with reasons."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.errors import FirmlakeError
from firmlake.functions.fields import finite_or_null
from firmlake.functions.identifiers import (
    is_company_document,
    is_company_id,
    is_person_document,
)
from firmlake.functions.text import is_blank
from firmlake.operators.companies import drop_null_keys
from firmlake.operators.skew import salted_join
from firmlake.schemas import (
    CORPORATE_PARTNER,
    FOREIGN_PARTNER,
    PERSON_PARTNER,
    SIZE_CODES,
    SIZE_NOT_STATED,
)
from firmlake.sources.register import read_silver, read_table
from firmlake.sources.scratch import scratch_path
from firmlake.sources.tables import VersionedTable, new_batch_id


@dataclass(frozen=True)
class ValidationResult:
    """The accepted and quarantined tables written by a validation run."""

    accepted: DataFrame
    quarantined: DataFrame


def validate_companies(companies: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing the rules each company row fails (empty if valid)."""
    duplicate_keys = (
        drop_null_keys(companies).groupBy("cnpj").count().filter("count > 1")
    )
    rules = {
        "bad_key": is_company_id(F.col("cnpj")),
        "repeated_key": F.col("count").isNull(),
        "no_name": ~is_blank(F.col("razao_social")),
        "bad_capital": finite_or_null(F.col("capital_social")) >= 0,
        "bad_size": F.col("cod_porte").isin(SIZE_NOT_STATED, *SIZE_CODES),
    }
    joined = salted_join(companies, duplicate_keys, "cnpj", "left")
    return joined.select(*companies.columns, _failure_reasons(rules))


def validate_partners(partners: DataFrame, companies: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing the rules each partner row fails (empty if valid)."""
    company_keys = (
        drop_null_keys(companies)
        .select("cnpj")
        .distinct()
        .withColumn("is_known", F.lit(True))
    )
    partner_type = F.col("tipo_socio")
    document = F.col("documento_socio")
    rules = {
        "bad_key": is_company_id(F.col("cnpj")),
        "unknown_company": F.col("cnpj").isNull() | F.col("is_known"),
        "bad_type": partner_type.isin(
            CORPORATE_PARTNER, PERSON_PARTNER, FOREIGN_PARTNER
        ),
        "no_name": ~is_blank(F.col("nome_socio")),
        "bad_document": F.when(
            partner_type == CORPORATE_PARTNER, is_company_document(document)
        )
        .when(partner_type == PERSON_PARTNER, is_person_document(document))
        .otherwise(True),
    }
    return salted_join(partners, company_keys, "cnpj", "left").select(
        *partners.columns, _failure_reasons(rules)
    )


def _failure_reasons(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the rules that evaluate to false or null."""
    failures = [
        F.when(is_valid, None).otherwise(reason) for reason, is_valid in rules.items()
    ]
    return F.concat_ws(",", *failures).alias("reasons")


def write_validation_result(
    validated: DataFrame, input_count: int, path: str, batch_id: str
) -> ValidationResult:
    """Write validated rows to the accepted and quarantine tables in a single pass and commit.

    The two tables are the ``verdict=accepted`` and ``verdict=quarantined`` partitions of one table
    version, which is committed only if its total row count equals ``input_count``.
    """
    labeled = validated.withColumn(
        "verdict", F.expr("IF(reasons = '', 'accepted', 'quarantined')")
    )
    table = VersionedTable(
        validated.sparkSession, path, labeled.schema, partition_by=["verdict"]
    )
    version = table.stage(labeled, batch_id)
    staged = table.read(version)
    if (staged_count := staged.count()) != input_count:
        raise FirmlakeError(
            f"validation stored {staged_count} rows for {input_count} input rows"
        )
    table.commit(version)
    return ValidationResult(
        accepted=staged.filter("verdict = 'accepted'").drop("verdict", "reasons"),
        quarantined=staged.filter("verdict = 'quarantined'").drop("verdict"),
    )


def company_validation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate the Silver companies and return the quarantined rows."""
    companies = read_table(spark, data_dir, "empresas")
    path = root or scratch_path(spark, "validated-companies")
    validated = validate_companies(companies)
    return write_validation_result(
        validated, companies.count(), path, new_batch_id()
    ).quarantined


def partner_validation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate the Silver partners and return the quarantined rows."""
    companies, partners = read_silver(spark, data_dir)
    path = root or scratch_path(spark, "validated-partners")
    validated = validate_partners(partners, companies)
    return write_validation_result(
        validated, partners.count(), path, new_batch_id()
    ).quarantined
