"""DuckDB SQL fragments shared by the ``sql`` module of each package.

Those modules define each job's expected output in simple SQL that is not designed to scale. They
read the register's tables by name, and the tests compare every job against its reference query.
"""

COMPANY_VALUE_COLUMNS = "razao_social, natureza_juridica, qualificacao_responsavel, capital_social, cod_porte"
COMPANY_COLUMNS = f"cnpj, {COMPANY_VALUE_COLUMNS}"
PARTNER_COLUMNS = (
    "cnpj, tipo_socio, nome_socio, documento_socio, codigo_qualificacao_socio"
)

IS_RECORD = "line_no <> 1 AND trim(line, ' ') <> ''"
IS_IDENTIFIED = (
    "cnpj IS NOT NULL AND documento_socio IS NOT NULL AND nome_socio IS NOT NULL"
)

FIELDS = """list_transform(regexp_extract_all(line || ';', '("[^"]*"|[^;]*);', 1),
                           lambda field: nullif(trim(field, '"'), ''))"""

DELIVERY_ARCHIVES = """(
    SELECT *, CASE WHEN lower(file_path) LIKE '%socio%' THEN 'socio' ELSE 'empresas' END AS category
    FROM landing_files
    WHERE file_path NOT LIKE '%/%' AND lower(file_path) LIKE '%.zip'
      AND (lower(file_path) LIKE '%socio%' OR lower(file_path) LIKE '%empresas%'))"""

PARTNER_SUMMARY = """(
    SELECT cnpj, count(*) AS qtde_socios,
           bool_or(coalesce(codigo_qualificacao_socio = 'foreign', false)) AS flag_socio_estrangeiro
    FROM socios GROUP BY cnpj)"""

COMPANY_FACTS = f"""(
    SELECT cnpj, coalesce(bool_or(cod_porte = '03' AND qtde_socios > 1), false) AS is_target,
           max(capital_social::DOUBLE) FILTER (isfinite(capital_social)) AS capital
    FROM empresas LEFT JOIN {PARTNER_SUMMARY} USING (cnpj) GROUP BY cnpj)"""


def integer_field(position: int) -> str:
    field = f"fields[{position}]"
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS INT) END"


def float_field(position: int) -> str:
    field = f"fields[{position}]"
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN try_cast({field} AS FLOAT) END"


TYPED_COMPANY_FIELDS = f"""
    fields[1] AS cnpj, fields[2] AS razao_social, {integer_field(3)} AS natureza_juridica,
    {integer_field(4)} AS qualificacao_responsavel, {float_field(5)} AS capital_social,
    fields[6] AS cod_porte"""

TYPED_PARTNER_FIELDS = f"""
    fields[1] AS cnpj, {integer_field(2)} AS tipo_socio, fields[3] AS nome_socio,
    fields[4] AS documento_socio, fields[5] AS codigo_qualificacao_socio"""

COMPANY_RECORDS = f"""(
    SELECT *, {TYPED_COMPANY_FIELDS}
    FROM (SELECT *, {FIELDS} AS fields FROM bronze_lines
          WHERE category = 'empresas' AND {IS_RECORD}))"""

PARTNER_RECORDS = f"""(
    SELECT *, {TYPED_PARTNER_FIELDS}
    FROM (SELECT *, {FIELDS} AS fields FROM bronze_lines
          WHERE category = 'socio' AND {IS_RECORD}))"""


def latest_batch_id(category: str) -> str:
    return f"""(SELECT batch_id FROM bronze_lines WHERE category = '{category}'
                ORDER BY ingested_at DESC, batch_id DESC LIMIT 1)"""


LATEST_BATCH_COMPANIES = f"""(
    SELECT {COMPANY_COLUMNS} FROM {COMPANY_RECORDS} WHERE batch_id = {latest_batch_id("empresas")})"""
LATEST_BATCH_PARTNERS = f"""(
    SELECT {PARTNER_COLUMNS} FROM {PARTNER_RECORDS} WHERE batch_id = {latest_batch_id("socio")})"""


def deduplicate_companies(companies: str, key: str = "cnpj") -> str:
    order_by = ", ".join(
        f"{column} DESC NULLS LAST" for column in COMPANY_VALUE_COLUMNS.split(", ")
    )
    return f"""(SELECT * FROM {companies} WHERE cnpj IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"""


def gold_of(companies: str, partners: str) -> str:
    return f"""(
        SELECT p.*, coalesce(c.cod_porte = '03' AND p.qtde_socios > 1, false) AS doc_alvo
        FROM {PARTNER_SUMMARY.replace("FROM socios", f"FROM {partners}")} p
        LEFT JOIN {companies} c ON c.cnpj = p.cnpj)"""


def batch_sequence(table: str) -> str:
    return f"""(
        SELECT batch_id, row_number() OVER in_time AS place, lag(batch_id) OVER in_time AS earlier,
               lead(batch_id) OVER in_time AS later
        FROM (SELECT DISTINCT batch_id FROM {table}) WINDOW in_time AS (ORDER BY batch_id))"""


RUNS = """(
    SELECT run, lag(run) OVER (ORDER BY run) AS earlier_run,
           (SELECT max(batch_id) FROM empresa_versions WHERE batch_id <= run) AS company_batch,
           (SELECT max(batch_id) FROM socio_versions WHERE batch_id <= run) AS partner_batch
    FROM (SELECT batch_id AS run FROM empresa_versions
          UNION SELECT batch_id FROM socio_versions))"""
