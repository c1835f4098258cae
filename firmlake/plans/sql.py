"""DuckDB reference queries that compute the expected results of the lake's jobs for tests."""

from firmlake.schemas import COMPANY_SCHEMA, PARTNER_SCHEMA
from firmlake.sql import (
    COMPANY_COLUMNS,
    COMPANY_RECORDS,
    DELIVERY_ARCHIVES,
    FIELDS,
    IS_RECORD,
    LATEST_BATCH_COMPANIES,
    LATEST_BATCH_PARTNERS,
    PARTNER_COLUMNS,
    PARTNER_RECORDS,
    PARTNER_SUMMARY,
    RUNS,
    TYPED_COMPANY_FIELDS,
    TYPED_PARTNER_FIELDS,
    gold_of,
    deduplicate_companies,
)

PENDING_ARCHIVES = f"""
SELECT file_path, category, file_size, modified_at
FROM {DELIVERY_ARCHIVES} ANTI JOIN processed_archives USING (file_path, file_size, modified_at)
"""

BATCH_CATALOGUE = f"""
SELECT category, batch_id, count(DISTINCT archive_name) AS file_count, count(*) AS line_count,
       count(*) FILTER ({IS_RECORD}) AS record_count, max(ingested_at) AS last_ingested_at,
       row_number() OVER (PARTITION BY category ORDER BY max(ingested_at) DESC, batch_id DESC) = 1
           AS is_latest
FROM bronze_lines GROUP BY category, batch_id
"""

ALL_COMPANY_RECORDS = (
    f"SELECT batch_id, archive_name, line_no, {COMPANY_COLUMNS} FROM {COMPANY_RECORDS}"
)

ALL_PARTNER_RECORDS = (
    f"SELECT batch_id, archive_name, line_no, {PARTNER_COLUMNS} FROM {PARTNER_RECORDS}"
)


def _records_by_header(category: str, columns: list[str], typed_fields: str) -> str:
    return f"""
    WITH lines AS (
        SELECT *, {FIELDS} AS written FROM bronze_lines
        WHERE category = '{category}' AND trim(line, ' ') <> ''
    ), headers AS (
        SELECT batch_id, archive_name,
               string_split(lower(replace(ltrim(line, chr(65279)), '"', '')), ';') AS header
        FROM lines WHERE line_no = 1 AND list_sort(header) = {sorted(columns)}
    )
    SELECT batch_id, archive_name, line_no, {typed_fields}
    FROM (SELECT *, [written[list_position(coalesce(header, {columns}), name)] FOR name IN {columns}]
                        AS fields
          FROM lines LEFT JOIN headers USING (batch_id, archive_name)
          WHERE line_no <> 1 OR header IS NULL)"""


COMPANIES_BY_HEADER = _records_by_header(
    "empresas", COMPANY_SCHEMA.names, TYPED_COMPANY_FIELDS
)

PARTNERS_BY_HEADER = _records_by_header(
    "socio", PARTNER_SCHEMA.names, TYPED_PARTNER_FIELDS
)

COMPANIES_WITH_EXACT_CAPITAL = rf"""
SELECT batch_id, archive_name, line_no, cnpj, razao_social, natureza_juridica,
       qualificacao_responsavel,
       try_cast(CASE WHEN regexp_full_match(fields[5], '-?[0-9]+([.,][0-9][0-9]?)?')
                     THEN replace(fields[5], ',', '.')
                     WHEN regexp_full_match(fields[5], '-?[0-9]{{1,3}}(\.[0-9]{{3}})+,[0-9][0-9]?')
                     THEN replace(replace(fields[5], '.', ''), ',', '.')
                END AS DECIMAL(18, 2)) AS capital_social,
       cod_porte
FROM {COMPANY_RECORDS}
"""

SILVER_COMPANIES = f"SELECT * FROM {LATEST_BATCH_COMPANIES}"

SILVER_PARTNERS = f"SELECT * FROM {LATEST_BATCH_PARTNERS}"

GOLD_PROFILE = f"SELECT * FROM {gold_of('empresas', 'socios')}"

GOLD_FROM_BRONZE = (
    f"SELECT * FROM {gold_of(LATEST_BATCH_COMPANIES, LATEST_BATCH_PARTNERS)}"
)

PARTNER_COUNTS = f"SELECT cnpj, qtde_socios FROM {PARTNER_SUMMARY}"

FOREIGN_PARTNER_FLAGS = f"SELECT cnpj, flag_socio_estrangeiro FROM {PARTNER_SUMMARY}"

ENRICHED_SUMMARIES = f"SELECT * FROM {PARTNER_SUMMARY} LEFT JOIN empresas USING (cnpj)"

TARGET_FLAGS = f"""
SELECT cnpj, cod_porte, qtde_socios,
       coalesce(cod_porte = '03' AND qtde_socios > 1, false) AS doc_alvo
FROM ({ENRICHED_SUMMARIES})
"""

PUBLISHED_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT cnpj) AS distinct_keys,
               count(*) - count(cnpj) AS null_keys
        FROM {table}"""
    for name, table in [
        ("empresa", "empresas"),
        ("socio", "socios"),
        ("gold_empresas", gold_of("empresas", "socios")),
    ]
)

LATEST_COMPANY_VERSION = """
SELECT * FROM empresa_versions WHERE batch_id = (SELECT max(batch_id) FROM empresa_versions)
"""

LAST_COMMITTED_COMPANY_VERSION = """
SELECT * FROM empresa_versions QUALIFY dense_rank() OVER (ORDER BY batch_id DESC) = 2
"""

PARTNER_VERSION_AS_OF = """
SELECT * FROM socio_versions
WHERE batch_id = (SELECT max(batch_id) FROM socio_versions WHERE batch_id <= '20241001_000000')
"""

UPSERTED_COMPANIES = f"""
WITH incoming AS {deduplicate_companies(LATEST_BATCH_COMPANIES)}, existing AS {deduplicate_companies("empresas")}
SELECT *, 'kept' AS merge_action FROM existing ANTI JOIN incoming USING (cnpj)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN existing USING (cnpj)
UNION ALL SELECT *, 'unchanged' FROM (SELECT * FROM incoming INTERSECT SELECT * FROM existing)
UNION ALL SELECT *, 'updated' FROM (SELECT * FROM incoming EXCEPT SELECT * FROM existing)
          WHERE cnpj IN (SELECT cnpj FROM existing)
"""

MERGED_PARTNER_LISTS = f"""
WITH incoming AS (SELECT * FROM {LATEST_BATCH_PARTNERS} WHERE cnpj IS NOT NULL)
SELECT *, 'delivered' AS origin FROM incoming
UNION ALL SELECT *, 'stored' FROM socios ANTI JOIN incoming USING (cnpj)
"""

GOLD_BY_RUN = f"""
SELECT p.run AS batch_id, p.cnpj, qtde_socios, flag_socio_estrangeiro,
       coalesce(c.cod_porte = '03' AND qtde_socios > 1, false) AS doc_alvo
FROM (SELECT run, company_batch, cnpj, count(*) AS qtde_socios,
             bool_or(coalesce(codigo_qualificacao_socio = 'foreign', false))
                 AS flag_socio_estrangeiro
      FROM {RUNS} JOIN socio_versions ON batch_id = partner_batch GROUP BY ALL) p
LEFT JOIN empresa_versions c ON c.batch_id = p.company_batch AND c.cnpj = p.cnpj
"""

LAST_GOLD_CHANGES = f"""
SELECT cnpj, qtde_socios, flag_socio_estrangeiro, doc_alvo,
       sum(CASE WHEN batch_id = run THEN 1 ELSE -1 END)::BIGINT AS row_delta
FROM ({GOLD_BY_RUN})
JOIN (SELECT * FROM {RUNS} ORDER BY run DESC LIMIT 1) ON batch_id IN (run, earlier_run)
GROUP BY ALL HAVING row_delta <> 0
"""
