-- Each airport's yearly traffic in both directions.
WITH ends AS (
    SELECT *, aeroporto_origem_sigla AS airport, true AS leaving FROM routed_flights
    UNION ALL
    SELECT *, aeroporto_destino_sigla, false FROM routed_flights
), airports AS (
    SELECT
        ano, airport,
        coalesce(sum(passageiros_pagos) FILTER (leaving), 0)::BIGINT AS boarded,
        coalesce(sum(passageiros_pagos) FILTER (NOT leaving), 0)::BIGINT AS landed,
        coalesce(sum(decolagens) FILTER (leaving), 0)::BIGINT AS departures,
        coalesce(sum(decolagens) FILTER (NOT leaving), 0)::BIGINT AS arrivals,
        count(DISTINCT nullif(aeroporto_destino_sigla, airport)) FILTER (leaving) AS destinations,
        count(DISTINCT empresa_sigla) AS carriers
    FROM ends
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY ano ORDER BY boarded + landed DESC) AS traffic_rank
FROM airports
