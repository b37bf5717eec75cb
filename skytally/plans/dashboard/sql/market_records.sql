-- The fields of the exported market records. How their JSON text spells a number is left open.
SELECT * REPLACE (
    if(isfinite(total_ask), total_ask, NULL) AS total_ask,
    if(isfinite(total_rpk), total_rpk, NULL) AS total_rpk
)
FROM market_monthly
