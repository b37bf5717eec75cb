-- The staged rows between two located airports, with their great-circle distance.
SELECT
    f.*,
    a.latitude_deg AS origem_lat, a.longitude_deg AS origem_lon,
    b.latitude_deg AS destino_lat, b.longitude_deg AS destino_lon,
    2 * 6371 * asin(sqrt(least(1,
        sin((b.north - a.north) / 2) ** 2
        + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2
    ))) AS direct_km
FROM staged_flights f
JOIN located_airports a ON a.ident = aeroporto_origem_sigla
JOIN located_airports b ON b.ident = aeroporto_destino_sigla
