-- The 150 busiest airport pairs of each year that are not on the map.
WITH pairs AS (
    SELECT
        ano, aeroporto_origem_sigla, aeroporto_destino_sigla,
        sum(total_passageiros_pagos + total_passageiros_gratis)::BIGINT AS passengers,
        count(*) AS variants,
        passengers - sum(total_passageiros)::BIGINT AS uncounted_passengers,
        row_number() OVER (
            PARTITION BY ano
            ORDER BY passengers DESC, aeroporto_origem_sigla, aeroporto_destino_sigla
        ) AS true_rank,
        min(route_rank) AS map_rank
    FROM annual_routes
    GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (map_rank) FROM pairs WHERE true_rank <= 150 AND map_rank > 150
