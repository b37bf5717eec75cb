-- After a restart, the dashboard holds what one export of the newest delivery would have written.
WITH flight_stats AS (SELECT * FROM newest_delivery)
SELECT * FROM dashboard_export
