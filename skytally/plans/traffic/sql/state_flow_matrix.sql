-- Yearly passengers between states.
WITH flows AS (
    SELECT
        ano, aeroporto_origem_uf AS a, aeroporto_destino_uf AS b,
        coalesce(sum(total_passageiros_pagos), 0)::BIGINT AS paid
    FROM routes_monthly
    WHERE aeroporto_origem_uf IS NOT NULL AND aeroporto_destino_uf IS NOT NULL
    GROUP BY ALL
)
SELECT
    f.ano, f.a AS aeroporto_origem_uf, f.b AS aeroporto_destino_uf,
    f.paid AS paid_passengers, coalesce(back.paid, 0) AS return_passengers,
    f.paid / nullif(sum(f.paid) OVER (PARTITION BY f.ano, f.a), 0) AS origin_share,
    f.paid / nullif(sum(f.paid) OVER (PARTITION BY f.ano, f.b), 0) AS destination_share
FROM flows f
LEFT JOIN flows back ON back.ano = f.ano AND back.a = f.b AND back.b = f.a
