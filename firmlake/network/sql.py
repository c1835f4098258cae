"""Reference DuckDB queries that give the expected output of the network jobs in tests."""

from firmlake.sql import COMPANY_FACTS, IS_IDENTIFIED

_LINKS_CTE = """links AS (
    SELECT DISTINCT left(documento_socio, 8) AS src, cnpj AS dst FROM socios
    WHERE cnpj IS NOT NULL AND tipo_socio = 1
      AND regexp_full_match(documento_socio, '[0-9]{14}'))"""

# Includes the path from a company back to itself, where there is one.
_PATHS_CTE = f"""{_LINKS_CTE}, paths(src, dst, distance) USING KEY (src, dst) AS (
    SELECT src, dst, 1 FROM links
    UNION ALL
    SELECT DISTINCT p.src, l.dst, p.distance + 1 FROM paths p JOIN links l ON l.src = p.dst
    ANTI JOIN recurring.paths known ON known.src = p.src AND known.dst = l.dst)"""

_MEMBERSHIPS_CTE = f"""seats AS (
    SELECT DISTINCT cnpj, documento_socio, nome_socio FROM socios WHERE {IS_IDENTIFIED})"""

BENEFICIAL_OWNERS = f"""
WITH RECURSIVE {_PATHS_CTE}
SELECT dst AS cnpj, documento_socio, nome_socio, distance, src AS via_cnpj
FROM paths JOIN socios ON socios.cnpj = src
WHERE src <> dst AND tipo_socio IN (2, 3) AND nome_socio IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dst, documento_socio, nome_socio ORDER BY distance, src) = 1
"""

FOREIGN_INFLUENCE = f"""
WITH RECURSIVE {_PATHS_CTE},
sources AS (SELECT cnpj FROM socios
            WHERE cnpj IS NOT NULL AND codigo_qualificacao_socio = 'foreign')
SELECT * FROM (SELECT cnpj, 0 AS distance, cnpj AS source_cnpj FROM sources
               UNION ALL
               SELECT dst, distance, src FROM paths WHERE src IN (SELECT cnpj FROM sources))
QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY distance, source_cnpj) = 1
"""

OWNERSHIP_CYCLES = f"""
WITH RECURSIVE {_PATHS_CTE}
SELECT forth.src AS cnpj, min(forth.dst) AS ring_id, count(*) AS ring_size,
       bool_or(forth.src = forth.dst AND forth.distance = 1) AS owns_itself
FROM paths forth JOIN paths back ON back.src = forth.dst AND back.dst = forth.src GROUP BY forth.src
"""

HOLDING_TOTALS = f"""
WITH RECURSIVE {_PATHS_CTE}
SELECT src AS owner_cnpj, count(*) FILTER (distance = 1) AS direct_holdings,
       count(*) AS all_holdings, max(distance) AS max_distance,
       count(*) FILTER (is_target) AS target_holdings, sum(capital) AS total_capital
FROM paths LEFT JOIN {COMPANY_FACTS} facts ON facts.cnpj = dst WHERE src <> dst GROUP BY src
"""

_PAGE_RANK_CTES = ", ".join(
    f"""scores_{iteration + 1} AS MATERIALIZED (
        SELECT c.cnpj, 0.15 + 0.85 * coalesce(sum(owned.score / owners), 0) AS score
        FROM scores_0 c LEFT JOIN shares ON src = c.cnpj
        LEFT JOIN scores_{iteration} owned ON owned.cnpj = dst GROUP BY c.cnpj)"""
    for iteration in range(20)
)

OWNER_RANKS = f"""
WITH {_LINKS_CTE},
shares AS (SELECT *, count(*) OVER (PARTITION BY dst) AS owners FROM links WHERE src <> dst),
scores_0 AS (SELECT DISTINCT unnest([src, dst]) AS cnpj, 1::DOUBLE AS score FROM shares),
{_PAGE_RANK_CTES}
SELECT * FROM scores_20
"""

RELATED_COMPANIES = f"""
WITH {_MEMBERSHIPS_CTE}, sized AS (SELECT *, count(*) OVER (PARTITION BY cnpj) AS board FROM seats)
SELECT a.cnpj AS cnpj_a, b.cnpj AS cnpj_b, count(*) AS shared_partners,
       count(*) / (a.board + b.board - count(*)) AS overlap
FROM sized a JOIN sized b USING (documento_socio, nome_socio)
WHERE a.cnpj < b.cnpj GROUP BY a.cnpj, b.cnpj, a.board, b.board HAVING count(*) > 1
"""

BUSINESS_ASSOCIATES = f"""
WITH {_MEMBERSHIPS_CTE},
busy AS (SELECT * FROM seats QUALIFY count(*) OVER (PARTITION BY documento_socio, nome_socio) > 1)
SELECT a.documento_socio AS document_a, a.nome_socio AS name_a, b.documento_socio AS document_b,
       b.nome_socio AS name_b, count(*) AS shared_companies
FROM busy a JOIN busy b USING (cnpj)
WHERE (a.documento_socio, a.nome_socio) < (b.documento_socio, b.nome_socio)
GROUP BY ALL HAVING count(*) > 1
"""

ECONOMIC_GROUPS = f"""
WITH RECURSIVE {_LINKS_CTE}, {_MEMBERSHIPS_CTE},
edges AS (SELECT * FROM links UNION SELECT dst, src FROM links
          UNION
          SELECT a.cnpj, b.cnpj FROM seats a JOIN seats b USING (documento_socio, nome_socio)),
least_ids(cnpj, group_id) USING KEY (cnpj) AS (
    SELECT cnpj, cnpj
    FROM (SELECT cnpj FROM socios WHERE cnpj IS NOT NULL UNION SELECT src FROM links)
    UNION ALL
    SELECT dst, min(changed.group_id)
    FROM least_ids changed JOIN edges ON src = changed.cnpj
    JOIN recurring.least_ids known ON known.cnpj = dst AND changed.group_id < known.group_id
    GROUP BY dst)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM least_ids
"""
