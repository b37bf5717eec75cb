-- The market mart.
SELECT
    ano, mes, natureza, empresa_sigla, empresa_nome, empresa_nacionalidade,
    sum(decolagens)::BIGINT AS total_decolagens,
    sum(passageiros_pagos)::BIGINT AS total_passageiros_pagos,
    sum(ask) AS total_ask,
    sum(rpk) AS total_rpk
FROM staged_flights
GROUP BY ALL
