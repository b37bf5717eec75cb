-- Yearly ratios of each carrier, each over the rows in which both figures are finite.
SELECT
    ano, empresa_sigla,
    coalesce(sum(decolagens), 0)::BIGINT AS departures,
    sum(rpk) FILTER (isfinite(rpk) AND isfinite(ask))
        / nullif(sum(ask) FILTER (isfinite(rpk) AND isfinite(ask)), 0)
        AS load_factor,
    sum(rtk) FILTER (isfinite(rtk) AND isfinite(atk))
        / nullif(sum(atk) FILTER (isfinite(rtk) AND isfinite(atk)), 0)
        AS weight_load_factor,
    sum(km) FILTER (isfinite(km) AND isfinite(decolagens))
        / nullif(sum(decolagens) FILTER (isfinite(km) AND isfinite(decolagens)), 0)
        AS stage_km,
    sum(assentos) FILTER (isfinite(assentos) AND isfinite(decolagens))
        / nullif(sum(decolagens) FILTER (isfinite(assentos) AND isfinite(decolagens)), 0)
        AS seats_per_flight,
    sum(km) FILTER (isfinite(km) AND isfinite(horas_voadas))
        / nullif(sum(horas_voadas) FILTER (isfinite(km) AND isfinite(horas_voadas)), 0)
        AS speed_kmh,
    sum(litres) FILTER (isfinite(litres) AND isfinite(rtk))
        / nullif(sum(rtk) FILTER (isfinite(litres) AND isfinite(rtk)), 0)
        AS litres_per_rtk
FROM (SELECT *, distancia_voada_km AS km, combustivel_litros AS litres FROM staged_flights)
GROUP BY ALL
