-- Components, from everything that the locally lowest codes can reach.
WITH RECURSIVE links AS (
    SELECT ano, a, b FROM flown_links UNION SELECT ano, b, a FROM flown_links
), reach AS (
    SELECT ano, a AS start, a AS airport FROM links GROUP BY ano, a HAVING a < min(b)
    UNION
    SELECT r.ano, start, b FROM reach r JOIN links l ON l.ano = r.ano AND a = airport
), members AS (
    SELECT *, count(*) OVER (PARTITION BY ano, component) AS component_size
    FROM (SELECT ano, airport, min(start) AS component FROM reach GROUP BY ALL)
)
SELECT *, component = first(component) OVER largest AS in_main
FROM members
WINDOW largest AS (PARTITION BY ano ORDER BY component_size DESC, component)
