-- Shortest paths from each year's hub, by offering every improvement to the next airports.
WITH RECURSIVE links AS (
    SELECT ano, a, b, sum(decolagens) AS flown, sum(distancia_voada_km) / sum(decolagens) AS length
    FROM flown_links
    WHERE isfinite(distancia_voada_km) AND distancia_voada_km > 0
    GROUP BY ALL
), hubs AS (
    SELECT ano, a AS hub
    FROM links
    GROUP BY ano, a
    QUALIFY row_number() OVER (PARTITION BY ano ORDER BY sum(flown) DESC, a) = 1
), best(ano, airport, legs, km) USING KEY (ano, airport) AS (
    SELECT ano, hub, 0::BIGINT, 0::DOUBLE FROM hubs
    UNION ALL
    SELECT l.ano, b, min(least(s.legs + 1, known.legs)), min(least(s.km + length, known.km))
    FROM best s
    JOIN links l ON l.ano = s.ano AND a = s.airport
    LEFT JOIN recurring.best known ON known.ano = l.ano AND known.airport = b
    WHERE known.legs IS NULL OR s.legs + 1 < known.legs OR s.km + length < known.km
    GROUP BY ALL
)
SELECT ano, airport, hub, legs, km
FROM (SELECT ano, a AS airport FROM links UNION SELECT ano, b FROM links)
JOIN hubs USING (ano)
LEFT JOIN best USING (ano, airport)
