-- Each year's 150 heaviest routes.
WITH weighed AS (
    SELECT
        *,
        list_sum([if(isfinite(x), x, 0) FOR x IN [carga_paga_kg, carga_gratis_kg, correio_kg]]) AS kg
    FROM routed_flights
)
SELECT
    ano, aeroporto_origem_sigla, aeroporto_destino_sigla,
    row_number() OVER (
        PARTITION BY ano ORDER BY sum(kg) DESC, aeroporto_origem_sigla, aeroporto_destino_sigla
    ) AS lane_rank,
    sum(kg) AS weight_kg,
    sum(if(isfinite(correio_kg), correio_kg, 0)) AS mail_kg,
    sum(if(assentos = 0, kg, 0)) / sum(kg) AS freighter_share
FROM weighed
GROUP BY 1, 2, 3
HAVING sum(kg) > 0
QUALIFY lane_rank <= 150
