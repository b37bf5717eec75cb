-- Every raw row with its year and month as integers, where they are.
SELECT
    *,
    try_cast(regexp_extract(ano, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS staged_year,
    try_cast(regexp_extract(mes, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS staged_month
FROM flight_stats
