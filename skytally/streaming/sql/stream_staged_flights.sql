-- The staged rows of all delivered lines.
WITH flight_stats AS (SELECT * FROM delivered_rows)
SELECT * FROM staged_flights
