"""DuckDB reference queries that the tests use to verify the output of the quality jobs."""

from firmlake.schemas import COMPANY_SCHEMA, PARTNER_SCHEMA
from firmlake.sql import (
    COMPANY_RECORDS,
    IS_RECORD,
    LATEST_BATCH_COMPANIES,
    LATEST_BATCH_PARTNERS,
    PARTNER_RECORDS,
    deduplicate_companies,
    latest_batch_id,
    batch_sequence,
)

MALFORMED_LINES = f"""
SELECT batch_id, archive_name, line_no, category, line, len(fields)::INT AS field_count,
       (fields[3] IS NOT NULL AND natureza_juridica IS NULL)::INT
       + (fields[4] IS NOT NULL AND qualificacao_responsavel IS NULL)::INT
       + (fields[5] IS NOT NULL AND capital_social IS NULL)::INT AS bad_numbers
FROM {COMPANY_RECORDS} WHERE field_count <> 6 OR bad_numbers > 0
UNION ALL
SELECT batch_id, archive_name, line_no, category, line, len(fields)::INT AS field_count,
       (fields[2] IS NOT NULL AND tipo_socio IS NULL)::INT AS bad_numbers
FROM {PARTNER_RECORDS} WHERE field_count <> 5 OR bad_numbers > 0
"""

HEADER_KINDS = f"""
WITH files AS (
    SELECT category, batch_id, archive_name, max(line) FILTER (line_no = 1) AS first_line,
           count(*) FILTER ({IS_RECORD}) AS record_count
    FROM bronze_lines WHERE category IN ('empresas', 'socio') GROUP BY ALL
), headers AS (
    SELECT *, CASE category WHEN 'empresas' THEN {COMPANY_SCHEMA.names}
                            ELSE {PARTNER_SCHEMA.names} END AS expected,
           string_split(lower(replace(regexp_replace(first_line, '^' || chr(65279), ''), '"', '')),
                        ';') AS pieces
    FROM files WHERE first_line IS NOT NULL
)
SELECT category, batch_id, archive_name,
       CASE WHEN pieces = expected THEN 'expected'
            WHEN list_sort(pieces) = list_sort(expected) THEN 'reordered'
            WHEN trim(first_line, ' ') = '' THEN 'blank' ELSE 'data' END AS header_kind,
       record_count
FROM headers
"""

DUPLICATE_FILES = f"""
SELECT category, batch_id, archive_name, first_value(batch_id) OVER copies AS original_batch_id,
       first_value(archive_name) OVER copies AS original_archive, len(records) AS record_count,
       records = first_value(records) OVER copies AS same_order
FROM (SELECT category, batch_id, archive_name, list(line ORDER BY line_no) AS records
      FROM bronze_lines WHERE {IS_RECORD} GROUP BY ALL)
WINDOW copies AS (PARTITION BY category, list_sort(records) ORDER BY batch_id, archive_name)
QUALIFY row_number() OVER copies > 1
"""

LAYER_DIFFERENCES = " UNION ALL ".join(
    f"""SELECT *, bronze_records - matched_rows AS only_in_bronze,
               silver_rows - matched_rows AS only_in_silver,
               bronze_records = matched_rows AND silver_rows = matched_rows AS in_step
        FROM (SELECT '{category}' AS category, {latest_batch_id(category)} AS batch_id,
                     (SELECT count(*) FROM {records}) AS bronze_records,
                     (SELECT count(*) FROM {table}) AS silver_rows,
                     (SELECT count(*)
                      FROM (SELECT * FROM {records} INTERSECT ALL SELECT * FROM {table}))
                         AS matched_rows)
        WHERE batch_id IS NOT NULL"""
    for category, records, table in [
        ("empresas", LATEST_BATCH_COMPANIES, "empresas"),
        ("socio", LATEST_BATCH_PARTNERS, "socios"),
    ]
)

LEDGER_FINDINGS = """
SELECT file_path, entry.file_size, entry.modified_at, count(*) AS entries,
       count(DISTINCT batch_id) AS batches, max(batch_id) AS last_batch_id,
       CASE f.file_size = entry.file_size AND f.modified_at = entry.modified_at
            WHEN true THEN 'present' WHEN false THEN 'changed' ELSE 'gone' END AS file_state
FROM processed_archives entry LEFT JOIN landing_files f USING (file_path) GROUP BY ALL
"""

QUARANTINED_COMPANIES = """
SELECT *, concat_ws(',',
    CASE WHEN cnpj IS NULL OR NOT regexp_full_match(cnpj, '[0-9]{8}') THEN 'bad_key' END,
    CASE WHEN count(cnpj) OVER (PARTITION BY cnpj) > 1 THEN 'repeated_key' END,
    CASE WHEN razao_social IS NULL OR trim(razao_social, ' ') = '' THEN 'no_name' END,
    CASE WHEN capital_social IS NULL OR capital_social < 0 OR NOT isfinite(capital_social)
         THEN 'bad_capital' END,
    CASE WHEN cod_porte IS NULL OR cod_porte NOT IN ('00', '01', '03', '05') THEN 'bad_size' END
) AS reasons
FROM empresas QUALIFY reasons <> ''
"""

QUARANTINED_PARTNERS = r"""
SELECT * FROM (
    SELECT *, concat_ws(',',
        CASE WHEN cnpj IS NULL OR NOT regexp_full_match(cnpj, '[0-9]{8}') THEN 'bad_key' END,
        CASE WHEN cnpj IS NOT NULL AND NOT EXISTS (SELECT 1 FROM empresas e WHERE e.cnpj = s.cnpj)
             THEN 'unknown_company' END,
        CASE WHEN tipo_socio IS NULL OR tipo_socio NOT IN (1, 2, 3) THEN 'bad_type' END,
        CASE WHEN nome_socio IS NULL OR trim(nome_socio, ' ') = '' THEN 'no_name' END,
        CASE WHEN NOT regexp_full_match(coalesce(documento_socio, ''),
                      CASE tipo_socio WHEN 1 THEN '[0-9]{14}' WHEN 2 THEN '\*\*\*[0-9]{6}\*\*' END)
             THEN 'bad_document' END
    ) AS reasons
    FROM socios s)
WHERE reasons <> ''
"""

DEDUPLICATED_COMPANIES = f"""
SELECT * FROM {deduplicate_companies("empresas")}
JOIN (SELECT cnpj, count(*) AS copies, count(DISTINCT e) AS variants,
             count(DISTINCT coalesce(cod_porte = '03', false)) = 2 AS size_conflict
      FROM empresas e GROUP BY cnpj) USING (cnpj)
"""

# strip_accents matches Unicode decomposition plus nonspacing mark removal only for Latin script.
DEDUPLICATED_PARTNERS = """
WITH named AS (
    SELECT *, regexp_replace(trim(upper(strip_accents(nome_socio)), ' '), ' +', ' ', 'g')
                  AS name_key,
           count(*) OVER (PARTITION BY cnpj, documento_socio, nome_socio) AS uses
    FROM socios WHERE cnpj IS NOT NULL
)
SELECT cnpj, documento_socio, name_key,
       first(nome_socio ORDER BY uses DESC, nome_socio) AS nome_socio, count(*) AS copies,
       count(DISTINCT codigo_qualificacao_socio) AS role_count
FROM named GROUP BY cnpj, documento_socio, name_key
"""


def _column_profile(table: str, column: str, is_text: bool) -> str:
    length_expr = f"max(length({column}))" if is_text else "NULL"
    garbled_expr = (
        f"count(*) FILTER (contains({column}, chr(65533)))" if is_text else "NULL"
    )
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
               (SELECT coalesce(max(uses), 0)
                FROM (SELECT count({column}) AS uses FROM {table} GROUP BY {column})) AS top_count,
               CAST({length_expr} AS INT) AS max_length, CAST({garbled_expr} AS BIGINT) AS garbled_count
        FROM {table}"""


COLUMN_PROFILES = " UNION ALL ".join(
    _column_profile(table, field.name, field.dataType.simpleString() == "string")
    for table, schema in [("empresas", COMPANY_SCHEMA), ("socios", PARTNER_SCHEMA)]
    for field in schema
)

CODE_DRIFT = f"""
WITH cells AS (
    SELECT batch_id, 'natureza_juridica' AS column_name, natureza_juridica::TEXT AS code
    FROM empresa_versions
    UNION ALL SELECT batch_id, 'qualificacao_responsavel', qualificacao_responsavel::TEXT
    FROM empresa_versions
    UNION ALL SELECT batch_id, 'cod_porte', cod_porte FROM empresa_versions
), counts AS (
    SELECT v.batch_id, column_name, code, count(*) FILTER (c.batch_id = v.batch_id) AS new_rows,
           count(*) FILTER (c.batch_id = v.earlier) AS old_rows
    FROM {batch_sequence("empresa_versions")} v JOIN cells c ON c.batch_id IN (v.batch_id, v.earlier)
    WHERE v.earlier IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT *, new_rows / sum(new_rows) OVER one_column AS new_share,
           old_rows / sum(old_rows) OVER one_column AS old_share
    FROM counts WINDOW one_column AS (PARTITION BY batch_id, column_name)
)
SELECT batch_id, column_name, sum(new_rows) / sum(old_rows) AS row_ratio,
       coalesce(sum(new_share) FILTER (code IS NULL), 0) AS null_share,
       sum(abs(new_share - old_share)) / 2 AS drift
FROM shares GROUP BY ALL
"""

FOREIGN_MARKERS = """
SELECT by_exact_role, by_loose_role, by_type, count(*) AS companies,
       count(*) / sum(count(*)) OVER () AS share_of_companies
FROM (SELECT bool_or(coalesce(codigo_qualificacao_socio = 'foreign', false)) AS by_exact_role,
             bool_or(coalesce(lower(trim(codigo_qualificacao_socio, ' ')) = 'foreign', false))
                 AS by_loose_role,
             bool_or(coalesce(tipo_socio = 3, false)) AS by_type
      FROM socios WHERE cnpj IS NOT NULL GROUP BY cnpj)
GROUP BY by_exact_role, by_loose_role, by_type
"""

ROLE_GAPS = """
SELECT cnpj, qualificacao_responsavel, count(*) AS qtde_socios,
       count(*) - count(digits) AS unreadable_roles
FROM (SELECT DISTINCT cnpj, qualificacao_responsavel FROM empresas
      WHERE qualificacao_responsavel IS NOT NULL)
JOIN (SELECT cnpj, CASE WHEN regexp_full_match(codigo_qualificacao_socio, '[0-9]+')
                        THEN codigo_qualificacao_socio END AS digits
      FROM socios) USING (cnpj)
GROUP BY ALL HAVING count(*) FILTER (try_cast(digits AS INT) = qualificacao_responsavel) = 0
"""


def _with_repaired_key(table: str) -> str:
    return f"""(SELECT * REPLACE (lpad(digits, 8, '0') AS cnpj)
                FROM (SELECT *, replace(replace(cnpj, '.', ''), ' ', '') AS digits FROM {table})
                WHERE regexp_full_match(digits, '[0-9]{{1,8}}'))"""


REPAIRED_GOLD = f"""
SELECT *, qtde_socios > 1 AND cnpj IN (SELECT cnpj FROM {_with_repaired_key("empresas")}
                                       WHERE trim(cod_porte, ' ') IN ('03', '3')) AS doc_alvo
FROM (SELECT cnpj, count(DISTINCT (documento_socio, nome_socio)) AS qtde_socios,
             bool_or(coalesce(tipo_socio = 3, false)) AS flag_socio_estrangeiro
      FROM {_with_repaired_key("socios")} GROUP BY cnpj)
"""
