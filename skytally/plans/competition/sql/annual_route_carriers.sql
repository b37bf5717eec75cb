-- Distinct carriers of each route in a year and in its months.
WITH yearly AS (
    SELECT
        ano, aeroporto_origem_sigla, aeroporto_destino_sigla,
        count(DISTINCT empresa_sigla) AS carriers
    FROM routed_flights
    GROUP BY ALL
), monthly AS (
    SELECT
        ano, aeroporto_origem_sigla, aeroporto_destino_sigla, mes,
        count(DISTINCT empresa_sigla) AS n
    FROM routed_flights
    GROUP BY ALL
)
SELECT yearly.*, count(*) AS months, max(n) AS peak_carriers, sum(n)::BIGINT AS carrier_months
FROM yearly
NATURAL JOIN monthly
GROUP BY ALL
