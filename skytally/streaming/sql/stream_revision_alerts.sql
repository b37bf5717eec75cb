-- The carrier-months whose passengers moved by more than 5 percent since first published.
WITH totals AS (
    SELECT
        empresa_sigla, ano, mes, delivery_date,
        coalesce(sum(passageiros_pagos), 0)::BIGINT AS paid
    FROM staged_archive
    GROUP BY ALL
)
SELECT
    empresa_sigla, ano, mes,
    min(delivery_date) AS first_delivery, max(delivery_date) AS last_delivery,
    arg_min(paid, delivery_date) AS first_passengers,
    arg_max(paid, delivery_date) AS last_passengers
FROM totals
GROUP BY ALL
HAVING abs(last_passengers::HUGEINT - first_passengers) * 20 > abs(first_passengers)
