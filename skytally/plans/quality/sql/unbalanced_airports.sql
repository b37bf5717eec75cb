-- The airport-months in which a carrier's take-offs and landings are far apart.
WITH ends AS (
    SELECT empresa_sigla, aeroporto_origem_sigla AS airport, flown, departures AS up, 0 AS down
    FROM service_months
    UNION ALL
    SELECT empresa_sigla, aeroporto_destino_sigla, flown, 0, departures FROM service_months
)
SELECT
    empresa_sigla, airport, year(flown) AS ano, month(flown) AS mes,
    sum(up)::BIGINT AS departures, sum(down)::BIGINT AS arrivals,
    sum(up - down)::BIGINT AS surplus_departures
FROM ends
GROUP BY ALL
HAVING abs(surplus_departures) >= 5 AND 5 * abs(surplus_departures) > greatest(sum(up), sum(down))
