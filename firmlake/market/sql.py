"""DuckDB reference queries that produce the expected results for the market report tests."""

from firmlake.sql import (
    COMPANY_FACTS,
    COMPANY_VALUE_COLUMNS,
    IS_IDENTIFIED,
    PARTNER_SUMMARY,
    deduplicate_companies,
)

_SMALL_COMPANIES = "(SELECT * FROM empresas WHERE cod_porte = '03')"

LEAD_LIST = f"""
SELECT cnpj, razao_social, capital_social, qtde_socios, flag_socio_estrangeiro, partner_names
FROM {deduplicate_companies(_SMALL_COMPANIES)}
JOIN {PARTNER_SUMMARY} USING (cnpj)
JOIN (SELECT cnpj, list_sort(list_distinct(list(nome_socio))) AS partner_names
      FROM socios GROUP BY cnpj) USING (cnpj)
WHERE qtde_socios > 1
"""

BEST_CAPITALISED_TARGETS = f"""
SELECT natureza_juridica,
       row_number() OVER (PARTITION BY natureza_juridica
                          ORDER BY capital_social DESC, qtde_socios DESC, cnpj)::INT AS place,
       cnpj, razao_social, capital_social, qtde_socios
FROM {deduplicate_companies(f"(SELECT * FROM {_SMALL_COMPANIES} WHERE isfinite(capital_social))")}
JOIN {PARTNER_SUMMARY} USING (cnpj)
WHERE qtde_socios > 1 QUALIFY place <= 10
"""

RULE_SENSITIVITY = f"""
WITH histogram AS (
    SELECT cod_porte, coalesce(qtde_socios, 0) AS threshold, count(DISTINCT cnpj) AS companies_at
    FROM empresas LEFT JOIN {PARTNER_SUMMARY} USING (cnpj)
    WHERE cnpj IS NOT NULL AND cod_porte IS NOT NULL GROUP BY ALL
)
SELECT cod_porte, h.threshold, h.companies_at,
       coalesce(sum(o.companies_at) FILTER (o.threshold > h.threshold), 0)::BIGINT
           AS companies_above,
       companies_above / sum(o.companies_at) AS share_above
FROM histogram h JOIN histogram o USING (cod_porte) GROUP BY cod_porte, h.threshold, h.companies_at
"""

WIDE_COMPANIES = f"""
SELECT coalesce(c.cnpj, p.cnpj) AS cnpj, {COMPANY_VALUE_COLUMNS}, count(p.cnpj) AS qtde_socios,
       count(*) FILTER (tipo_socio = 1) AS corporate_rows,
       count(*) FILTER (tipo_socio = 2) AS person_rows,
       count(*) FILTER (tipo_socio = 3) AS foreigner_rows,
       CASE WHEN count(c.cnpj) = 0 THEN 'socios' WHEN count(p.cnpj) = 0 THEN 'empresas'
            ELSE 'both' END AS found_in
FROM {deduplicate_companies("empresas")} c
FULL JOIN (SELECT * FROM socios WHERE cnpj IS NOT NULL) p ON p.cnpj = c.cnpj
GROUP BY ALL
"""

SEGMENT_TOTALS = f"""
SELECT ['size_form', 'size', 'form', 'total'][1 + grouping(cod_porte, natureza_juridica)]
           AS grouped_by,
       cod_porte, natureza_juridica, count(*) AS companies,
       coalesce(sum(qtde_socios), 0)::BIGINT AS partner_rows,
       count(*) FILTER (is_target) AS target_companies,
       count(*) FILTER (flag_socio_estrangeiro) AS foreign_companies,
       sum(capital_social::DOUBLE) FILTER (isfinite(capital_social)) AS total_capital
FROM (SELECT *, cod_porte = '03' AND qtde_socios > 1 AS is_target
      FROM {deduplicate_companies("empresas")} LEFT JOIN {PARTNER_SUMMARY} USING (cnpj))
GROUP BY CUBE (cod_porte, natureza_juridica) HAVING count(*) > 0
"""

CAPITAL_QUANTILES = f"""
SELECT cod_porte, n AS companies,
       sorted[ceil(0.25 * n)::INT] AS p25, sorted[ceil(0.5 * n)::INT] AS p50,
       sorted[ceil(0.75 * n)::INT] AS p75, sorted[ceil(0.99 * n)::INT] AS p99,
       list_sum(sorted[n - ceil(0.01 * n)::INT + 1:]) / nullif(list_sum(sorted), 0)
           AS top_percent_share
FROM (SELECT cod_porte, count(*) AS n, list_sort(list(capital_social::DOUBLE)) AS sorted
      FROM {deduplicate_companies("empresas")}
      WHERE isfinite(capital_social) AND capital_social >= 0 GROUP BY cod_porte)
"""

PORTFOLIOS = f"""
SELECT documento_socio, nome_socio, count(*) AS companies, count(is_target) AS known_companies,
       count(*) FILTER (is_target) AS target_companies, sum(capital) AS total_capital
FROM (SELECT DISTINCT cnpj, documento_socio, nome_socio FROM socios WHERE {IS_IDENTIFIED})
LEFT JOIN {COMPANY_FACTS} USING (cnpj) GROUP BY ALL
"""

ROLE_MIX = """
SELECT natureza_juridica, tipo_socio, codigo_qualificacao_socio, count(*) AS partner_rows,
       count(DISTINCT cnpj) AS companies,
       count(*) / sum(count(*)) OVER (PARTITION BY natureza_juridica) AS share_of_form
FROM socios
LEFT JOIN (SELECT cnpj, max(natureza_juridica) AS natureza_juridica FROM empresas GROUP BY cnpj)
    USING (cnpj)
GROUP BY natureza_juridica, tipo_socio, codigo_qualificacao_socio
"""
