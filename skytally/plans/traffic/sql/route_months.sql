-- Paid passengers of each directed route in each real month that has rows.
SELECT
    aeroporto_origem_sigla, aeroporto_destino_sigla, ano, mes,
    coalesce(sum(passageiros_pagos), 0)::BIGINT AS paid_passengers
FROM routed_flights
WHERE mes BETWEEN 1 AND 12
GROUP BY ALL
