-- Each distinct raw row, with when and how often it was delivered.
SELECT
    * EXCLUDE (delivery_date),
    min(delivery_date) AS first_delivery, max(delivery_date) AS last_delivery,
    count(DISTINCT delivery_date) AS deliveries, count(*) AS copies
FROM stats_archive
GROUP BY ALL
