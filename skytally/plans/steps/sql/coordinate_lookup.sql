-- Every airport pair with the coordinates of its ends.
SELECT DISTINCT
    aeroporto_origem_sigla, aeroporto_destino_sigla,
    a.latitude_deg AS origem_lat, a.longitude_deg AS origem_lon,
    b.latitude_deg AS destino_lat, b.longitude_deg AS destino_lon
FROM routed_flights f
LEFT JOIN airport_coordinates a ON a.ident = aeroporto_origem_sigla
LEFT JOIN airport_coordinates b ON b.ident = aeroporto_destino_sigla
