-- The raw rows that staging drops, with the reason.
SELECT
    * EXCLUDE (staged_year, staged_month, all_text),
    CASE
        WHEN lower(ano) = 'ano' THEN 'header'
        WHEN all_text = '' THEN 'empty'
        WHEN staged_year IS NULL THEN 'bad_year'
        ELSE 'bad_month'
    END AS reason
FROM (SELECT *, concat(*COLUMNS(*)) AS all_text FROM judged_rows)
WHERE staged_year IS NULL OR staged_month IS NULL
