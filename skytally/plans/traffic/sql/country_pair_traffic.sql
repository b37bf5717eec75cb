-- Yearly traffic between two countries, by the carriers' nationality.
WITH crossings AS (
    SELECT *, aeroporto_origem_pais AS here, aeroporto_destino_pais AS there FROM staged_flights
), markets AS (
    SELECT
        ano, least(here, there) AS country_a, greatest(here, there) AS country_b,
        empresa_nacionalidade,
        coalesce(sum(passageiros_pagos) FILTER (here < there), 0)::BIGINT AS passengers_a_to_b,
        coalesce(sum(passageiros_pagos) FILTER (here > there), 0)::BIGINT AS passengers_b_to_a,
        coalesce(sum(carga_paga_kg) FILTER (isfinite(carga_paga_kg)), 0) AS cargo_kg
    FROM crossings
    WHERE here <> '' AND there <> '' AND here <> there
    GROUP BY ALL
)
SELECT
    *,
    (passengers_a_to_b + passengers_b_to_a)
        / nullif(sum(passengers_a_to_b + passengers_b_to_a) OVER pair, 0) AS passenger_share
FROM markets
WINDOW pair AS (PARTITION BY ano, country_a, country_b)
