-- Each carrier's yearly change in passenger-kilometres, split by logarithmic means.
WITH years AS (
    SELECT
        empresa_sigla, ano, sum(decolagens)::DOUBLE AS flights, sum(distancia_voada_km) AS km,
        sum(ask) AS ask, sum(rpk) AS rpk
    FROM staged_flights
    WHERE empresa_sigla <> '' AND ano BETWEEN 2000 AND 2099 AND mes BETWEEN 1 AND 12
        AND decolagens > 0 AND distancia_voada_km > 0 AND ask > 0 AND rpk > 0
        AND isfinite(distancia_voada_km) AND isfinite(ask) AND isfinite(rpk)
    GROUP BY ALL
), compared AS (
    SELECT n, p, if(n.rpk = p.rpk, n.rpk, (n.rpk - p.rpk) / ln(n.rpk / p.rpk)) AS mean
    FROM years n
    JOIN years p ON p.empresa_sigla = n.empresa_sigla AND p.ano = n.ano - 1
)
SELECT
    n.empresa_sigla, n.ano, n.rpk, n.rpk - p.rpk AS rpk_change,
    mean * ln(n.flights / p.flights) AS from_departures,
    mean * ln((n.km / n.flights) / (p.km / p.flights)) AS from_stage_length,
    mean * ln((n.ask / n.km) / (p.ask / p.km)) AS from_aircraft_size,
    mean * ln((n.rpk / n.ask) / (p.rpk / p.ask)) AS from_load_factor
FROM compared
