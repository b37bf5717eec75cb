-- The unreported months between two reported months of a carrier.
WITH reported AS (
    SELECT DISTINCT empresa_sigla, make_date(ano, mes, 1) AS filed
    FROM staged_flights
    WHERE empresa_sigla <> '' AND ano BETWEEN 2000 AND 2099 AND mes BETWEEN 1 AND 12
), steps AS (
    SELECT *, lead(filed) OVER (PARTITION BY empresa_sigla ORDER BY filed) AS resumed FROM reported
)
SELECT
    empresa_sigla,
    (filed + INTERVAL 1 MONTH)::DATE AS gap_start,
    (resumed - INTERVAL 1 MONTH)::DATE AS gap_end,
    date_diff('month', filed, resumed) - 1 AS months
FROM steps
WHERE date_diff('month', filed, resumed) > 1
