-- The raw rows of the newest archived delivery.
SELECT * EXCLUDE (delivery_date)
FROM stats_archive
QUALIFY dense_rank() OVER (ORDER BY delivery_date DESC) = 1
