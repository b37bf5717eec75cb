-- Months more than six median deviations from the median of their service and year.
WITH monthly AS (
    SELECT
        empresa_sigla, aeroporto_origem_sigla, aeroporto_destino_sigla, ano, mes,
        sum(passageiros_pagos)::BIGINT AS paid_passengers
    FROM routed_flights
    WHERE empresa_sigla <> '' AND mes BETWEEN 1 AND 12 AND passageiros_pagos IS NOT NULL
    GROUP BY ALL
), series AS (
    SELECT
        empresa_sigla, aeroporto_origem_sigla, aeroporto_destino_sigla, ano,
        median(paid_passengers::DOUBLE) AS median_passengers,
        mad(paid_passengers::DOUBLE) AS median_deviation
    FROM monthly
    GROUP BY ALL
    HAVING count(*) >= 6
)
SELECT *, (paid_passengers - median_passengers) / median_deviation AS score
FROM monthly
NATURAL JOIN series
WHERE median_deviation > 0 AND abs(paid_passengers - median_passengers) > 6 * median_deviation
