-- Load factors by stage length, with the median weighted by departures.
WITH banded AS (
    SELECT
        *,
        rpk / ask AS fill,
        list_max([
            b FOR b IN [0, 250, 500, 1000, 2000, 4000, 8000] IF b <= distancia_voada_km / decolagens
        ])::BIGINT AS band_km
    FROM staged_flights
    WHERE decolagens > 0 AND distancia_voada_km > 0 AND ask > 0 AND rpk >= 0
        AND isfinite(distancia_voada_km) AND isfinite(ask) AND isfinite(rpk)
), running AS (
    SELECT *, 2 * sum(decolagens) OVER (band ORDER BY fill) >= sum(decolagens) OVER band AS half
    FROM banded
    WINDOW band AS (PARTITION BY ano, band_km)
)
SELECT
    ano, band_km, sum(decolagens)::BIGINT AS departures,
    sum(rpk) / sum(ask) AS load_factor, min(fill) FILTER (half) AS median_load
FROM running
GROUP BY ALL
