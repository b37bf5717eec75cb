-- The raw rows that have a period.
SELECT * EXCLUDE (staged_year, staged_month)
FROM judged_rows
WHERE staged_year IS NOT NULL AND staged_month IS NOT NULL
