-- The market mart of the newest delivery alone.
WITH flight_stats AS (SELECT * FROM newest_delivery)
SELECT *, (SELECT max(delivery_date) FROM stats_archive) AS delivery_date FROM market_monthly
