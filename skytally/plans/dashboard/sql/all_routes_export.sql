-- The whole route mart with coordinates, numbered in key order.
WITH placed AS (
    SELECT
        r.*,
        a.latitude_deg AS origem_lat, a.longitude_deg AS origem_lon,
        b.latitude_deg AS destino_lat, b.longitude_deg AS destino_lon,
        row_number() OVER (ORDER BY
        ano, mes, natureza,
        aeroporto_origem_sigla, aeroporto_origem_nome, aeroporto_origem_uf,
        aeroporto_origem_regiao, aeroporto_origem_pais,
        aeroporto_destino_sigla, aeroporto_destino_nome, aeroporto_destino_uf,
        aeroporto_destino_regiao, aeroporto_destino_pais
        ) AS position
    FROM routes_monthly r
    LEFT JOIN airport_coordinates a ON a.ident = aeroporto_origem_sigla
    LEFT JOIN airport_coordinates b ON b.ident = aeroporto_destino_sigla
)
SELECT * REPLACE (
    if(isfinite(total_carga_paga_kg), total_carga_paga_kg, NULL) AS total_carga_paga_kg,
    if(isfinite(total_ask), total_ask, NULL) AS total_ask,
    if(isfinite(total_rpk), total_rpk, NULL) AS total_rpk,
    if(isfinite(load_factor), load_factor, NULL) AS load_factor,
    if(isfinite(origem_lat), origem_lat, NULL) AS origem_lat,
    if(isfinite(origem_lon), origem_lon, NULL) AS origem_lon,
    if(isfinite(destino_lat), destino_lat, NULL) AS destino_lat,
    if(isfinite(destino_lon), destino_lon, NULL) AS destino_lon
)
FROM placed
