-- The raw table after every delivery was loaded: the newest file without its first line.
WITH newest AS (
    SELECT * FROM delivery_lines QUALIFY delivery_date = max(delivery_date) OVER ()
)
SELECT * EXCLUDE (line_no, delivery_date)
FROM delivered_rows
WHERE line_no IN (SELECT line_no FROM newest) AND line_no > (SELECT min(line_no) FROM newest)
