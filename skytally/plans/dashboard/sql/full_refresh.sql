-- The export's summary when its inputs are the newest delivered file and the airport file.
WITH flight_stats AS (SELECT * FROM raw_reload),
airport_list AS (SELECT * FROM airport_csv_load)
SELECT * FROM dashboard_export
