-- Yearly flows between five-degree cells.
SELECT
    ano,
    floor(origem_lat / 5)::BIGINT * 5 AS origin_cell_lat,
    floor(origem_lon / 5)::BIGINT * 5 AS origin_cell_lon,
    floor(destino_lat / 5)::BIGINT * 5 AS destination_cell_lat,
    floor(destino_lon / 5)::BIGINT * 5 AS destination_cell_lon,
    count(DISTINCT (aeroporto_origem_sigla, aeroporto_destino_sigla)) AS routes,
    coalesce(sum(decolagens), 0)::BIGINT AS departures,
    coalesce(sum(passageiros_pagos), 0)::BIGINT AS paid_passengers
FROM located_flights
GROUP BY ALL
