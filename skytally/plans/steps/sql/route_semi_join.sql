-- The filings on the routes of the map.
SELECT
    empresa_sigla, ano, mes, aeroporto_origem_sigla, aeroporto_destino_sigla, natureza,
    grupo_voo, passageiros_pagos
FROM staged_flights f
SEMI JOIN top_route_keys k USING (ano, aeroporto_origem_sigla, aeroporto_destino_sigla)
