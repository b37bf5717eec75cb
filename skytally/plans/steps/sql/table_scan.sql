-- The raw table as it is.
SELECT * FROM flight_stats
