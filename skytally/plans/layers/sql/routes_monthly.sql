-- The route mart.
SELECT
    ano, mes, natureza,
    aeroporto_origem_sigla, aeroporto_origem_nome, aeroporto_origem_uf,
    aeroporto_origem_regiao, aeroporto_origem_pais,
    aeroporto_destino_sigla, aeroporto_destino_nome, aeroporto_destino_uf,
    aeroporto_destino_regiao, aeroporto_destino_pais,
    count(DISTINCT empresa_sigla) AS qtd_empresas,
    sum(decolagens)::BIGINT AS total_decolagens,
    sum(passageiros_pagos)::BIGINT AS total_passageiros_pagos,
    sum(passageiros_gratis)::BIGINT AS total_passageiros_gratis,
    (sum(passageiros_pagos) + sum(passageiros_gratis))::BIGINT AS total_passageiros,
    sum(carga_paga_kg) AS total_carga_paga_kg,
    sum(ask) AS total_ask,
    sum(rpk) AS total_rpk,
    sum(rpk) / nullif(sum(ask), 0) AS load_factor
FROM routed_flights
GROUP BY ALL
