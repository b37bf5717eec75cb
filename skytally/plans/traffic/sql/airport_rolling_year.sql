-- Each origin's unbroken monthly series with its running totals.
WITH monthly AS (
    SELECT aeroporto_origem_sigla AS airport, ano * 12 + mes - 1 AS n, sum(paid_passengers) AS paid
    FROM route_months
    WHERE ano BETWEEN 2000 AND 2099
    GROUP BY ALL
), calendar AS (
    SELECT airport, unnest(generate_series(min(n), max(n))) AS n FROM monthly GROUP BY airport
), series AS (
    SELECT airport, n, coalesce(paid, 0) AS paid FROM calendar LEFT JOIN monthly USING (airport, n)
)
SELECT
    airport AS aeroporto_origem_sigla, n // 12 AS ano, n % 12 + 1 AS mes,
    paid::BIGINT AS paid_passengers,
    (sum(paid) OVER (PARTITION BY airport ORDER BY n ROWS 11 PRECEDING))::BIGINT AS trailing_year,
    (sum(paid) OVER (PARTITION BY airport, n // 12 ORDER BY n))::BIGINT AS year_to_date
FROM series
