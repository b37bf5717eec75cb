-- The route marts of the last two deliveries, compared row by row.
WITH marts AS (
    (WITH flight_stats AS (SELECT * FROM previous_delivery) SELECT *, 0 AS side FROM routes_monthly)
    UNION ALL
    (WITH flight_stats AS (SELECT * FROM newest_delivery) SELECT *, 1 AS side FROM routes_monthly)
), packed AS (
    SELECT
        *,
        [qtd_empresas, total_decolagens, total_passageiros_pagos, total_passageiros_gratis,
            total_passageiros] AS counts,
        [total_carga_paga_kg, total_ask, total_rpk, load_factor] AS doubles
    FROM marts
), paired AS (
    SELECT
        *,
        count(*) OVER same_key AS sides,
        lag(counts) OVER (same_key ORDER BY side) AS old_counts,
        list_zip(doubles, lag(doubles) OVER (same_key ORDER BY side)) AS pairs
    FROM packed
    WINDOW same_key AS (PARTITION BY
        ano, mes, natureza,
        aeroporto_origem_sigla, aeroporto_origem_nome, aeroporto_origem_uf,
        aeroporto_origem_regiao, aeroporto_origem_pais,
        aeroporto_destino_sigla, aeroporto_destino_nome, aeroporto_destino_uf,
        aeroporto_destino_regiao, aeroporto_destino_pais
    )
)
SELECT
    * EXCLUDE (side, counts, doubles, sides, old_counts, pairs),
    CASE
        WHEN sides = 1 THEN if(side = 1, 'inserted', 'deleted')
        WHEN counts IS NOT DISTINCT FROM old_counts AND list_bool_and([
            p[1] IS NOT DISTINCT FROM p[2] OR coalesce(
                isfinite(p[1] - p[2]) AND abs(p[1] - p[2]) <= 1e-9 * greatest(abs(p[1]), abs(p[2])),
                false
            ) FOR p IN pairs
        ]) THEN 'kept'
        ELSE 'updated'
    END AS action
FROM paired
WHERE sides = 1 OR side = 1
