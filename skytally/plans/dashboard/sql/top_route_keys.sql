-- The years and airport pairs on the route map.
SELECT DISTINCT
    ano, aeroporto_origem_sigla, aeroporto_destino_sigla,
    ano || '|' || aeroporto_origem_sigla || '|' || aeroporto_destino_sigla AS route_key
FROM annual_routes
WHERE route_rank <= 150
