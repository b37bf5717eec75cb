-- One-stop connections, counted by listing every one.
WITH links AS (
    SELECT DISTINCT ano, a, b FROM flown_links
), facts AS (
    SELECT ano, b AS airport, 'origin' AS kind FROM links
    UNION ALL
    SELECT ano, a, 'destination' FROM links
    UNION ALL
    SELECT i.ano, i.b, if(direct.a IS NULL, 'indirect', 'also direct')
    FROM links i
    JOIN links o ON o.ano = i.ano AND o.a = i.b AND o.b <> i.a
    LEFT JOIN links direct ON direct.ano = i.ano AND direct.a = i.a AND direct.b = o.b
)
SELECT
    ano, airport,
    count(*) FILTER (kind = 'origin') AS origins,
    count(*) FILTER (kind = 'destination') AS destinations,
    count(*) FILTER (kind IN ('indirect', 'also direct')) AS connections,
    count(*) FILTER (kind = 'indirect') AS indirect_connections
FROM facts
GROUP BY ALL
