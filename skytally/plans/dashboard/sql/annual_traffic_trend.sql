-- Paid passengers per year against 2019 and the year before.
WITH years AS (
    SELECT
        ano,
        count(DISTINCT mes) FILTER (mes BETWEEN 1 AND 12) AS months,
        sum(total_passageiros_pagos)::BIGINT AS paid
    FROM market_monthly
    GROUP BY ano
)
SELECT
    ano, months, paid AS total_passageiros_pagos,
    paid / nullif((SELECT paid FROM years WHERE ano = 2019), 0) AS ratio_to_base,
    paid / nullif((SELECT paid FROM years WHERE ano = y.ano::HUGEINT - 1), 0) AS ratio_to_previous
FROM years y
