-- Each route-month beside the same month a year earlier and in 2019.
WITH monthly AS (
    SELECT * FROM route_months WHERE ano BETWEEN 2000 AND 2099
), earlier AS (
    SELECT * EXCLUDE (paid_passengers) REPLACE (ano + 1 AS ano), paid_passengers AS year_before
    FROM monthly
), base AS (
    SELECT * EXCLUDE (ano, paid_passengers), paid_passengers AS base_year
    FROM monthly
    WHERE ano = 2019
)
SELECT
    *,
    paid_passengers / nullif(year_before, 0) AS ratio_to_previous,
    paid_passengers / nullif(base_year, 0) AS ratio_to_base
FROM monthly
NATURAL LEFT JOIN earlier
NATURAL LEFT JOIN base
