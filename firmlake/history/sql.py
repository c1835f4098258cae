"""DuckDB reference queries that the tests use to verify the history jobs."""

from firmlake.sql import (
    COMPANY_COLUMNS,
    COMPANY_VALUE_COLUMNS,
    IS_IDENTIFIED,
    RUNS,
    deduplicate_companies,
    batch_sequence,
)

_VALUE_COLUMNS = COMPANY_VALUE_COLUMNS.split(", ")

_VERSIONED_COMPANIES = f"""(
    SELECT * FROM {deduplicate_companies("empresa_versions", "batch_id, cnpj")}
    JOIN {batch_sequence("empresa_versions")} USING (batch_id))"""

_VERSIONED_MEMBERSHIPS = f"""(
    SELECT DISTINCT cnpj, documento_socio, nome_socio, v.*
    FROM socio_versions s JOIN {batch_sequence("socio_versions")} v ON v.batch_id = s.batch_id
    WHERE {IS_IDENTIFIED})"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in _VALUE_COLUMNS
)

CHANGE_FEED = f"""
WITH companies AS {_VERSIONED_COMPANIES}
SELECT batch_id, 'inserted' AS change_kind, NULL::TEXT AS changed_columns, {COMPANY_COLUMNS}
FROM companies b ANTI JOIN companies a ON a.cnpj = b.cnpj AND a.batch_id = b.earlier
WHERE earlier IS NOT NULL
UNION ALL
SELECT later, 'deleted', NULL, {COMPANY_COLUMNS}
FROM companies a ANTI JOIN companies b ON a.cnpj = b.cnpj AND a.later = b.batch_id
WHERE later IS NOT NULL
UNION ALL
SELECT b.batch_id, 'updated', concat_ws(',', {_CHANGED_COLUMNS}) AS changed_columns, b.cnpj,
       {", ".join(f"b.{name}" for name in _VALUE_COLUMNS)}
FROM companies a JOIN companies b ON a.cnpj = b.cnpj AND a.later = b.batch_id
WHERE changed_columns <> ''
"""

SIZE_TRANSITIONS = f"""
WITH companies AS {_VERSIONED_COMPANIES}
SELECT a.cod_porte AS from_code, b.cod_porte AS to_code, count(*) AS step_count,
       count(DISTINCT a.cnpj) AS companies,
       count(*) / sum(count(*)) OVER (PARTITION BY a.cod_porte) AS share_of_from
FROM companies a JOIN companies b ON a.cnpj = b.cnpj AND a.later = b.batch_id
GROUP BY a.cod_porte, b.cod_porte
"""

COHORT_SURVIVAL = f"""
SELECT cohort_batch_id, batch_id, count(*) AS cohort_size,
       count(*) FILTER (list_contains(places, place)) AS companies_present,
       count(*) FILTER (list_has_all(places, generate_series(list_min(places), place)))
           AS companies_unbroken,
       companies_present / cohort_size AS survival_rate
FROM (SELECT min(batch_id) AS cohort_batch_id, list(place) AS places
      FROM {_VERSIONED_COMPANIES} GROUP BY cnpj)
JOIN {batch_sequence("empresa_versions")} ON batch_id >= cohort_batch_id
GROUP BY cohort_batch_id, batch_id
"""

COMPANY_PERIODS = f"""
SELECT {COMPANY_COLUMNS}, min(batch_id) AS valid_from, last(later ORDER BY place) AS valid_to,
       bool_or(later IS NULL) AS is_current
FROM (SELECT *, place - row_number() OVER (PARTITION BY {COMPANY_COLUMNS} ORDER BY place) AS stretch
      FROM {_VERSIONED_COMPANIES})
GROUP BY {COMPANY_COLUMNS}, stretch
"""

TENURES = f"""
SELECT cnpj, documento_socio, nome_socio, min(batch_id) AS first_batch_id,
       max(batch_id) AS last_batch_id, count(*) AS version_count,
       bool_or(later IS NULL) AS is_current
FROM (SELECT *, place - row_number() OVER (PARTITION BY cnpj, documento_socio, nome_socio
                                           ORDER BY place) AS stretch
      FROM {_VERSIONED_MEMBERSHIPS})
GROUP BY cnpj, documento_socio, nome_socio, stretch
"""

TURNOVER = f"""
WITH boards AS (
    SELECT cnpj, batch_id, later, list((documento_socio, nome_socio)) AS partners
    FROM {_VERSIONED_MEMBERSHIPS} GROUP BY ALL
)
SELECT batch_id, cnpj, new_size - stayed AS partners_joined, old_size - stayed AS partners_left,
       stayed AS partners_stayed, stayed = 0 AS changed_hands
FROM (SELECT b.batch_id, b.cnpj, len(a.partners) AS old_size, len(b.partners) AS new_size,
             len(list_intersect(a.partners, b.partners)) AS stayed
      FROM boards a JOIN boards b ON a.cnpj = b.cnpj AND a.later = b.batch_id)
WHERE stayed < greatest(old_size, new_size)
"""

TARGET_MOVEMENTS = f"""
WITH runs AS {RUNS}, states AS (
    SELECT run, earlier_run, cnpj, bool_or(has_size) AS has_size, sum(partners) AS partners
    FROM (SELECT run, earlier_run, cnpj, true AS has_size, 0 AS partners
          FROM runs JOIN empresa_versions ON batch_id = company_batch WHERE cod_porte = '03'
          UNION ALL SELECT run, earlier_run, cnpj, false, 1
          FROM runs JOIN socio_versions ON batch_id = partner_batch)
    WHERE cnpj IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT run AS batch_id, cnpj, coalesce(a.has_size, false) AS had_size,
           coalesce(b.has_size, false) AS has_size, coalesce(a.partners, 0) > 1 AS had_partners,
           coalesce(b.partners, 0) > 1 AS has_partners,
           coalesce(b.partners, 0)::BIGINT AS qtde_socios
    FROM (SELECT r.run, cnpj, has_size, partners
          FROM states s JOIN runs r ON r.earlier_run = s.run) a
    FULL JOIN (SELECT * FROM states WHERE earlier_run IS NOT NULL) b USING (run, cnpj)
)
SELECT batch_id, cnpj,
       CASE WHEN has_size AND has_partners THEN 'entered' ELSE 'left' END AS movement,
       CASE WHEN had_size <> has_size AND had_partners <> has_partners THEN 'both'
            WHEN had_size <> has_size THEN 'size' ELSE 'partners' END AS cause,
       qtde_socios
FROM steps WHERE (had_size AND had_partners) <> (has_size AND has_partners)
"""
