-- The staged rows that have both airport codes.
SELECT * FROM staged_flights WHERE aeroporto_origem_sigla <> '' AND aeroporto_destino_sigla <> ''
