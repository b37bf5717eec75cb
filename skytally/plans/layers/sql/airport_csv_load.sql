-- Code and coordinates of each line of the airport file, found by the names in its header.
WITH header AS (
    SELECT line_no AS header_line, fields AS names FROM airport_fields ORDER BY line_no LIMIT 1
), named AS (
    SELECT
        line_no,
        fields[list_position(names, 'ident')] AS ident,
        fields[list_position(names, 'latitude_deg')] AS latitude_deg,
        fields[list_position(names, 'longitude_deg')] AS longitude_deg
    FROM airport_fields
    JOIN header ON line_no > header_line
    WHERE line <> '' AND len(fields) <= len(names)
)
SELECT
    line_no,
    ident,
    try_cast(regexp_extract(
        COLUMNS('.*_deg'),
        '(?i)^[\s\v]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan)[\s\v]*$',
        1
    ) AS DOUBLE) AS "\0"
FROM named
