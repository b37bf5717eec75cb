-- The fields of each line of the airport file; null where the quoting is broken.
WITH pieces AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS pieces
    FROM airport_lines
)
SELECT
    * EXCLUDE (pieces),
    CASE WHEN array_to_string(pieces, ',') = line THEN
        [nullif(if(p LIKE '"%', replace(p[2:-2], '""', '"'), p), '') FOR p IN pieces]
    END AS fields
FROM pieces
