-- The share of each year's passengers on the map, and the routes needed for 80 percent.
WITH running AS (
    SELECT
        *,
        sum(total_passageiros) OVER (PARTITION BY ano ORDER BY route_rank) AS covered,
        sum(total_passageiros) OVER (PARTITION BY ano) AS everyone
    FROM annual_routes
)
SELECT
    ano, count(*) AS routes, everyone::BIGINT AS passengers,
    sum(total_passageiros) FILTER (route_rank <= 150)::BIGINT AS top_passengers,
    if(everyone > 0, top_passengers / everyone, NULL) AS top_share,
    min(route_rank) FILTER (everyone > 0 AND 5 * covered >= 4 * everyone) AS routes_for_80
FROM running
GROUP BY ano, everyone
