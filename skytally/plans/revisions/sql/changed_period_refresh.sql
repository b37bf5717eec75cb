-- What the newest delivery does to each period of the market mart.
WITH older AS (
    WITH flight_stats AS (SELECT * FROM previous_delivery) SELECT * FROM staged_flights
), newer AS (
    WITH flight_stats AS (SELECT * FROM newest_delivery) SELECT * FROM staged_flights
), mart AS (
    WITH flight_stats AS (SELECT * FROM newest_delivery) SELECT * FROM market_monthly
), differing AS (
    (SELECT * FROM newer EXCEPT ALL SELECT * FROM older)
    UNION ALL
    (SELECT * FROM older EXCEPT ALL SELECT * FROM newer)
), parts AS (
    SELECT ano, mes, 'mart' AS part, total_passageiros_pagos AS paid FROM mart
    UNION ALL
    SELECT ano, mes, 'older', NULL FROM older
    UNION ALL
    SELECT ano, mes, 'differing', NULL FROM differing
)
SELECT
    ano, mes,
    CASE
        WHEN NOT bool_or(part = 'older') THEN 'added'
        WHEN NOT bool_or(part = 'mart') THEN 'dropped'
        WHEN bool_or(part = 'differing') THEN 'rebuilt'
        ELSE 'untouched'
    END AS action,
    count(*) FILTER (part = 'mart') AS mart_rows,
    coalesce(sum(paid), 0)::BIGINT AS paid_passengers
FROM parts
GROUP BY ALL
