-- The staged rows in which an aircraft flew between two different airports.
SELECT *, aeroporto_origem_sigla AS a, aeroporto_destino_sigla AS b
FROM routed_flights
WHERE decolagens > 0 AND aeroporto_origem_sigla <> aeroporto_destino_sigla
