-- The runs of consecutive months of each service.
WITH paused AS (
    SELECT *, date_diff('month', lag(flown) OVER service, flown) - 1 AS pause
    FROM service_months
    WINDOW service AS (
        PARTITION BY empresa_sigla, aeroporto_origem_sigla, aeroporto_destino_sigla ORDER BY flown
    )
), numbered AS (
    SELECT *, count(*) FILTER (pause > 0) OVER life AS spell
    FROM paused
    WINDOW life AS (
        PARTITION BY empresa_sigla, aeroporto_origem_sigla, aeroporto_destino_sigla ORDER BY flown
    )
)
SELECT
    empresa_sigla, aeroporto_origem_sigla, aeroporto_destino_sigla,
    min(flown) AS first_month, max(flown) AS last_month, count(*) AS months,
    sum(departures)::BIGINT AS departures, sum(paid)::BIGINT AS paid_passengers,
    first(pause ORDER BY flown) AS pause_before
FROM numbered
GROUP BY 1, 2, 3, spell
