-- The routes of the map on which each carrier code is listed.
SELECT
    empresa_sigla, ano, natureza,
    aeroporto_origem_sigla, aeroporto_origem_nome, aeroporto_origem_uf,
    aeroporto_origem_regiao, aeroporto_origem_pais,
    aeroporto_destino_sigla, aeroporto_destino_nome, aeroporto_destino_uf,
    aeroporto_destino_regiao, aeroporto_destino_pais,
    total_passageiros,
    coalesce(sum(passageiros_pagos), 0)::BIGINT AS carrier_passengers,
    origem_lat, origem_lon, destino_lat, destino_lon
FROM top_routes_annual t
JOIN carrier_shares s USING (ano, aeroporto_origem_sigla, aeroporto_destino_sigla)
WHERE place <= 5 AND empresa_sigla <> ''
GROUP BY ALL
