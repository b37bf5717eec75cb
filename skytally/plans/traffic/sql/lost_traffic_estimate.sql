-- Each origin's passengers from 2020 to 2024 against its trend of 2000 to 2019.
WITH yearly AS (
    SELECT aeroporto_origem_sigla, ano, sum(passageiros_pagos) AS paid
    FROM routed_flights
    GROUP BY ALL
), calendar AS (
    SELECT aeroporto_origem_sigla, unnest(range(2000, 2025)) AS ano
    FROM yearly y
    WHERE y.ano = 2019 AND paid > 0
), series AS (
    SELECT * REPLACE (coalesce(paid, 0)::BIGINT AS paid) FROM calendar NATURAL LEFT JOIN yearly
), trends AS (
    SELECT aeroporto_origem_sigla, regr_slope(paid, ano) AS slope, regr_intercept(paid, ano) AS start
    FROM series
    WHERE ano <= 2019
    GROUP BY ALL
)
SELECT
    aeroporto_origem_sigla, ano, paid AS actual_passengers,
    greatest(0, start + slope * ano) AS expected_passengers,
    expected_passengers - paid AS shortfall,
    sum(shortfall) OVER (PARTITION BY aeroporto_origem_sigla ORDER BY ano) AS cumulative_shortfall
FROM series
NATURAL JOIN trends
WHERE ano >= 2020
