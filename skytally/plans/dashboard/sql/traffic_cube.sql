-- Totals for every subset of the four filters.
SELECT
    grouping(ano, natureza, grupo_voo, aeroporto_origem_regiao) AS rolled_up,
    ano, natureza, grupo_voo, aeroporto_origem_regiao,
    coalesce(sum(decolagens), 0)::BIGINT AS departures,
    coalesce(sum(passageiros_pagos), 0)::BIGINT AS paid_passengers,
    coalesce(sum(rpk) FILTER (isfinite(rpk)), 0)
        / nullif(sum(ask) FILTER (isfinite(ask)), 0) AS load_factor,
    count(DISTINCT empresa_sigla) AS carriers
FROM staged_flights
GROUP BY CUBE (ano, natureza, grupo_voo, aeroporto_origem_regiao)
HAVING count(*) > 0
