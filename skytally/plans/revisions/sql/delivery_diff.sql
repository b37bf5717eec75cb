-- The filings whose rows differ between a delivery and the one before.
WITH newer AS (
    SELECT s.* FROM staged_archive s JOIN deliveries d USING (delivery_date) WHERE turn > 1
), older AS (
    SELECT s.* REPLACE (next_date AS delivery_date)
    FROM staged_archive s
    JOIN deliveries d USING (delivery_date)
    WHERE next_date IS NOT NULL
), differing AS (
    (SELECT * FROM newer EXCEPT ALL SELECT * FROM older)
    UNION ALL
    (SELECT * FROM older EXCEPT ALL SELECT * FROM newer)
), counted AS (
    SELECT
        delivery_date, filing,
        count(*) FILTER (NOT is_new) AS rows_before,
        count(*) FILTER (is_new) AS rows_after,
        sum(passageiros_pagos) FILTER (NOT is_new)::BIGINT AS paid_before,
        sum(passageiros_pagos) FILTER (is_new)::BIGINT AS paid_after
    FROM (SELECT *, true AS is_new FROM newer UNION ALL SELECT *, false FROM older)
    GROUP BY ALL
)
SELECT
    delivery_date, unnest(filing),
    CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' ELSE 'revised' END
        AS change,
    rows_before, rows_after, paid_before, paid_after
FROM counted
SEMI JOIN differing USING (delivery_date, filing)
