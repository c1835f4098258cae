"""DuckDB reference queries that the tests use to validate the matching jobs."""

# DuckDB computes edit distance on bytes, so each pair's code points are first mapped to single bytes.
NAME_VARIANTS = """
WITH spellings AS (
    SELECT documento_socio, nome_socio, string_split(upper(nome_socio), '') AS letters,
           count(*) AS uses
    FROM socios WHERE tipo_socio = 2 AND documento_socio IS NOT NULL AND nome_socio IS NOT NULL
    GROUP BY documento_socio, nome_socio
), pairs AS (
    SELECT documento_socio, a.nome_socio AS name_a, b.nome_socio AS name_b, a.uses AS rows_a,
           b.uses AS rows_b, array_to_string(list_distinct(a.letters || b.letters), '') AS alphabet,
           (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) codes(code)) AS bytes
    FROM spellings a JOIN spellings b USING (documento_socio)
    WHERE a.nome_socio < b.nome_socio AND abs(len(a.letters) - len(b.letters)) <= 2
)
SELECT documento_socio, name_a, name_b,
       levenshtein(translate(upper(name_a), alphabet, bytes),
                   translate(upper(name_b), alphabet, bytes))::INT AS edit_distance,
       rows_a, rows_b
FROM pairs WHERE edit_distance <= 2
"""

# Returns all similar pairs. The job may miss a few, so tests measure its recall against this query.
ALL_SIMILAR_NAMES = """
WITH named AS (
    SELECT cnpj, regexp_replace(trim(upper(max(razao_social)), ' '), ' +', ' ', 'g') AS name
    FROM empresas WHERE cnpj IS NOT NULL GROUP BY cnpj
), grams AS (
    SELECT *, count(*) OVER (PARTITION BY cnpj) AS size
    FROM (SELECT DISTINCT cnpj, substring(name, unnest(range(1, length(name) - 1)), 3) AS gram
          FROM named)
)
SELECT a.cnpj AS cnpj_a, b.cnpj AS cnpj_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b USING (gram)
WHERE a.cnpj < b.cnpj GROUP BY a.cnpj, b.cnpj, a.size, b.size HAVING similarity >= 0.8
"""
