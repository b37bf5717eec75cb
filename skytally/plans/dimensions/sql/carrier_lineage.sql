-- The carrier codes that each code can reach through shared names.
WITH RECURSIVE uses AS (
    SELECT
        empresa_sigla AS code,
        lower(regexp_replace(empresa_nome, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS name,
        min(ano) AS first_year, max(ano) AS last_year
    FROM staged_flights
    WHERE empresa_sigla <> ''
    GROUP BY ALL
), reach AS (
    SELECT code AS empresa_sigla, code FROM uses
    UNION
    SELECT empresa_sigla, b.code
    FROM reach
    JOIN uses a USING (code)
    JOIN uses b ON a.name = b.name AND a.name <> ''
)
SELECT
    empresa_sigla, min(code) AS lineage, count(DISTINCT code) AS codes,
    min(first_year) AS first_year, max(last_year) AS last_year
FROM reach
JOIN uses USING (code)
GROUP BY ALL
