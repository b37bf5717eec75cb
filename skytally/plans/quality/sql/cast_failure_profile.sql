-- What becomes of the cells of each figure, by year.
WITH kept AS (
    SELECT * FROM judged_rows WHERE staged_year IS NOT NULL AND staged_month IS NOT NULL
), cells AS (
    SELECT
        staged_year, column_name, cell,
        regexp_replace(coalesce(cell, ''), '^[\s\v]+|[\s\v]+$', '', 'g') AS bare,
        CASE
            WHEN column_name IN ('passageiros_pagos', 'passageiros_gratis', 'decolagens', 'assentos')
                THEN try_cast(if(bare SIMILAR TO '[+-]?\d+', bare, NULL) AS BIGINT)
            WHEN bare SIMILAR TO '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan'
                THEN try_cast(bare AS DOUBLE)
        END AS number,
        bare <> '' AND number IS NULL AS lost,
        bare SIMILAR TO '[+-]?\d+,\d+' AS comma
    FROM kept
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        passageiros_pagos, passageiros_gratis, carga_paga_kg, carga_gratis_kg, correio_kg, ask,
        rpk, atk, rtk, combustivel_litros, distancia_voada_km, decolagens, carga_paga_km,
        carga_gratis_km, correio_km, assentos, payload, horas_voadas, bagagem_kg
    ))
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY staged_year, column_name, cell) AS alike FROM cells
)
SELECT
    staged_year AS ano, column_name,
    count(*) FILTER (bare = '') AS missing,
    count(*) FILTER (isfinite(number)) AS converted,
    count(*) FILTER (NOT isfinite(number)) AS non_finite,
    count(*) FILTER (lost) AS failed,
    count(*) FILTER (comma) AS comma_cells,
    coalesce(sum(try_cast(replace(bare, ',', '.') AS DOUBLE)) FILTER (comma), 0) AS comma_total,
    first(cell ORDER BY alike DESC, cell) FILTER (lost) AS commonest_failure
FROM counted
GROUP BY ALL
