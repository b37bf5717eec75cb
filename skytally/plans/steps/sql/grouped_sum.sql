-- Paid passengers per year, route and carrier.
SELECT
    ano, aeroporto_origem_sigla, aeroporto_destino_sigla, empresa_sigla, empresa_nome,
    sum(passageiros_pagos)::BIGINT AS passageiros_pagos
FROM routed_flights
GROUP BY ALL
