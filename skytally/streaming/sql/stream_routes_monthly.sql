-- Once all rows have arrived, the streamed mart is the batch mart.
SELECT * FROM routes_monthly
