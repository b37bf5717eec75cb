-- Filings by the number of deliveries that they missed.
WITH arrivals AS (
    SELECT
        filing, empresa_sigla, delivery_date AS arrival,
        last_day(make_date(ano, mes, 1)) AS month_end,
        sum(passageiros_pagos) AS paid
    FROM staged_archive
    WHERE ano BETWEEN 2000 AND 2099 AND mes BETWEEN 1 AND 12
    GROUP BY 1, 2, 3, 4
    QUALIFY arrival = min(arrival) OVER (PARTITION BY filing)
), delays AS (
    SELECT
        *,
        (SELECT count(*) FROM deliveries WHERE delivery_date > month_end AND delivery_date < arrival)
            AS delay
    FROM arrivals
    WHERE arrival > (SELECT min(delivery_date) FROM stats_archive)
)
SELECT empresa_sigla, delay, count(*) AS filings, coalesce(sum(paid), 0)::BIGINT AS paid_passengers
FROM delays
GROUP BY ALL
