-- The archived deliveries in order, each with the date of the next.
SELECT delivery_date, row_number() OVER dates AS turn, lead(delivery_date) OVER dates AS next_date
FROM (SELECT DISTINCT delivery_date FROM stats_archive)
WINDOW dates AS (ORDER BY delivery_date)
