-- Services whose distance per flight is more than 10 percent off the great circle.
WITH services AS (
    SELECT
        ano, empresa_sigla, aeroporto_origem_sigla, aeroporto_destino_sigla,
        sum(decolagens)::BIGINT AS departures,
        sum(distancia_voada_km) / sum(decolagens) AS reported_km,
        direct_km
    FROM located_flights
    WHERE aeroporto_origem_sigla <> aeroporto_destino_sigla
        AND decolagens > 0 AND isfinite(distancia_voada_km)
    GROUP BY ALL
)
SELECT * FROM services WHERE abs(reported_km - direct_km) > 0.1 * direct_km
