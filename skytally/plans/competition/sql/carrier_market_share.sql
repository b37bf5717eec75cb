-- Each carrier's shares and rank in a month's market.
WITH carriers AS (
    SELECT
        ano, mes, natureza, empresa_sigla,
        coalesce(sum(passageiros_pagos), 0)::BIGINT AS paid_passengers,
        coalesce(sum(rpk) FILTER (isfinite(rpk)), 0) AS total_rpk
    FROM staged_flights
    GROUP BY ALL
)
SELECT
    *,
    paid_passengers / nullif(sum(paid_passengers) OVER market, 0) AS passenger_share,
    total_rpk / nullif(sum(total_rpk) OVER market, 0) AS rpk_share,
    rank() OVER (market ORDER BY paid_passengers DESC) AS market_rank
FROM carriers
WINDOW market AS (PARTITION BY ano, mes, natureza)
