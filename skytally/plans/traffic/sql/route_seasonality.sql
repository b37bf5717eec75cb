-- Each month's mean ratio to its year's mean month, over a route's full years.
WITH full_years AS (
    SELECT aeroporto_origem_sigla, aeroporto_destino_sigla, ano, avg(paid_passengers) AS usual
    FROM route_months
    GROUP BY ALL
    HAVING count(*) FILTER (paid_passengers > 0) = 12
)
SELECT
    aeroporto_origem_sigla, aeroporto_destino_sigla, mes,
    count(*) AS full_years, avg(paid_passengers / usual) AS seasonal_index
FROM route_months m
NATURAL JOIN full_years
GROUP BY ALL
