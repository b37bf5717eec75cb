-- The market mart with its load factor.
SELECT *, total_rpk / nullif(total_ask, 0) AS load_factor FROM market_monthly
