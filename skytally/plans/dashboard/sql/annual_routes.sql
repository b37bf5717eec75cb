-- The route mart by year, with each route's place in its year.
WITH annual AS (
    SELECT
        ano, natureza,
        aeroporto_origem_sigla, aeroporto_origem_nome, aeroporto_origem_uf,
        aeroporto_origem_regiao, aeroporto_origem_pais,
        aeroporto_destino_sigla, aeroporto_destino_nome, aeroporto_destino_uf,
        aeroporto_destino_regiao, aeroporto_destino_pais,
        coalesce(sum(total_decolagens), 0)::BIGINT AS total_decolagens,
        coalesce(sum(total_passageiros_pagos), 0)::BIGINT AS total_passageiros_pagos,
        coalesce(sum(total_passageiros_gratis), 0)::BIGINT AS total_passageiros_gratis,
        coalesce(sum(total_passageiros), 0)::BIGINT AS total_passageiros,
        coalesce(sum(nullif(total_carga_paga_kg, 'NaN')), 0) AS total_carga_paga_kg,
        coalesce(sum(nullif(total_ask, 'NaN')), 0) AS total_ask,
        coalesce(sum(nullif(total_rpk, 'NaN')), 0) AS total_rpk
    FROM routes_monthly
    GROUP BY ALL
)
SELECT
    *,
    total_rpk / nullif(total_ask, 0) AS load_factor,
    row_number() OVER (
        PARTITION BY ano
        ORDER BY total_passageiros DESC, natureza,
        aeroporto_origem_sigla, aeroporto_origem_nome, aeroporto_origem_uf,
        aeroporto_origem_regiao, aeroporto_origem_pais,
        aeroporto_destino_sigla, aeroporto_destino_nome, aeroporto_destino_uf,
        aeroporto_destino_regiao, aeroporto_destino_pais
    ) AS route_rank
FROM annual
