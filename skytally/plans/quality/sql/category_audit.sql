-- The distinct values of the category columns, and the usual spelling of each.
WITH spellings AS (
    SELECT
        column_name, raw_value,
        count(*) AS row_count,
        count(*) FILTER (staged_year IS NOT NULL AND staged_month IS NOT NULL) AS staged_count,
        lower(strip_accents(regexp_replace(
            coalesce(raw_value, ''), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'
        ))) AS plain
    FROM judged_rows
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        empresa_nacionalidade, natureza, grupo_de_voo, COLUMNS('_(uf|regiao|pais|continente)$')
    ))
    GROUP BY column_name, raw_value
)
SELECT
    * EXCLUDE (plain),
    plain = '' AS blank,
    if(plain = '', NULL, first(raw_value) OVER alike) AS usual_value
FROM spellings
WINDOW alike AS (PARTITION BY column_name, plain ORDER BY row_count DESC, raw_value)
