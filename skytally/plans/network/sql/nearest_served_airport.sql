-- Each airport that lost its flights, compared with every airport that kept some.
WITH served AS (
    SELECT DISTINCT ano, ident, north, east
    FROM staged_flights f
    JOIN located_airports l ON ident = aeroporto_origem_sigla
    WHERE decolagens > 0
), lost AS (
    SELECT * REPLACE (ano::HUGEINT + 1 AS ano) FROM served EXCEPT SELECT * FROM served
)
SELECT
    b.ano, a.ident AS airport, b.ident AS nearest,
    2 * 6371 * asin(sqrt(least(1,
        sin((b.north - a.north) / 2) ** 2
        + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2
    ))) AS distance_km
FROM lost a
JOIN served b USING (ano)
QUALIFY row_number() OVER (PARTITION BY b.ano, airport ORDER BY round(distance_km, 9), nearest) = 1
