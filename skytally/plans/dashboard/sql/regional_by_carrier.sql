-- The regional totals of each carrier code on its own.
WITH own_routes AS (
    SELECT
        empresa_sigla, ano, mes, natureza,
        aeroporto_origem_sigla, aeroporto_origem_nome, aeroporto_origem_uf,
        aeroporto_origem_regiao, aeroporto_origem_pais,
        aeroporto_destino_sigla, aeroporto_destino_nome, aeroporto_destino_uf,
        aeroporto_destino_regiao, aeroporto_destino_pais,
        sum(decolagens) AS total_decolagens,
        sum(passageiros_pagos) AS total_passageiros_pagos,
        sum(passageiros_gratis) AS total_passageiros_gratis,
        sum(passageiros_pagos) + sum(passageiros_gratis) AS total_passageiros,
        sum(carga_paga_kg) AS total_carga_paga_kg,
        sum(ask) AS total_ask,
        sum(rpk) AS total_rpk
    FROM routed_flights
    WHERE aeroporto_origem_uf IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT
        empresa_sigla, ano, mes, aeroporto_origem_uf, aeroporto_origem_regiao,
        coalesce(sum(total_decolagens), 0)::BIGINT AS total_decolagens,
        coalesce(sum(total_passageiros_pagos), 0)::BIGINT AS total_passageiros_pagos,
        coalesce(sum(total_passageiros_gratis), 0)::BIGINT AS total_passageiros_gratis,
        coalesce(sum(total_passageiros), 0)::BIGINT AS total_passageiros,
        coalesce(sum(nullif(total_carga_paga_kg, 'NaN')), 0) AS total_carga_paga_kg,
        coalesce(sum(nullif(total_ask, 'NaN')), 0) AS total_ask,
        coalesce(sum(nullif(total_rpk, 'NaN')), 0) AS total_rpk
    FROM own_routes
    GROUP BY ALL
)
SELECT * REPLACE (
    if(isfinite(total_carga_paga_kg), total_carga_paga_kg, NULL) AS total_carga_paga_kg,
    if(isfinite(total_ask), total_ask, NULL) AS total_ask,
    if(isfinite(total_rpk), total_rpk, NULL) AS total_rpk,
    if(isfinite(load_factor), load_factor, NULL) AS load_factor
)
FROM (SELECT *, total_rpk / nullif(total_ask, 0) AS load_factor FROM totals)
