-- The fall in 2020 and the year of recovery, for routes and for origins.
WITH yearly AS (
    SELECT
        aeroporto_origem_sigla AS origin, aeroporto_destino_sigla AS destination, ano,
        coalesce(sum(passageiros_pagos), 0)::BIGINT AS paid
    FROM routed_flights
    GROUP BY origin, ano, ROLLUP (destination)
)
SELECT
    b.origin AS aeroporto_origem_sigla, b.destination AS aeroporto_destino_sigla,
    b.paid AS base_passengers,
    coalesce(max(y.paid) FILTER (y.ano = 2020), 0) AS crisis_passengers,
    crisis_passengers / b.paid AS crisis_ratio,
    min(y.ano) FILTER (y.ano >= 2020 AND y.paid >= b.paid) AS recovery_year
FROM yearly b
JOIN yearly y ON y.origin = b.origin AND y.destination IS NOT DISTINCT FROM b.destination
WHERE b.ano = 2019 AND b.paid > 0
GROUP BY 1, 2, 3
