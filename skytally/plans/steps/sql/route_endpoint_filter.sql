-- The filings that reach the route mart.
SELECT
    empresa_sigla, ano, mes, aeroporto_origem_sigla, aeroporto_destino_sigla, natureza,
    grupo_voo, passageiros_pagos
FROM routed_flights
