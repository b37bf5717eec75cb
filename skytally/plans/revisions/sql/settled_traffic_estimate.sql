-- The newest delivery's last six months, scaled by how months of the same age grew before.
WITH totals AS (
    SELECT
        ano, mes, delivery_date,
        date_diff('month', make_date(ano, mes, 1), date_trunc('month', delivery_date)) AS age,
        coalesce(sum(passageiros_pagos), 0)::BIGINT AS paid
    FROM staged_archive
    WHERE ano BETWEEN 2000 AND 2099 AND mes BETWEEN 1 AND 12
    GROUP BY 1, 2, 3
    QUALIFY delivery_date = max(delivery_date) OVER (PARTITION BY ano, mes, age)
), factors AS (
    SELECT a.age, sum(b.paid) / nullif(sum(a.paid), 0) AS growth
    FROM totals a
    JOIN totals b ON b.ano = a.ano AND b.mes = a.mes AND b.age = a.age + 1
    WHERE b.age <= 6
    GROUP BY ALL
)
SELECT
    ano, mes, paid AS paid_passengers, t.age,
    coalesce(product(growth), 1) AS expected_growth,
    paid * expected_growth AS settled_passengers
FROM totals t
LEFT JOIN factors f ON f.age >= t.age
WHERE t.age BETWEEN 1 AND 6 AND delivery_date = (SELECT max(delivery_date) FROM stats_archive)
GROUP BY 1, 2, 3, 4
