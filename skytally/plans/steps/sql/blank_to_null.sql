-- The staged states and regions.
SELECT COLUMNS('_(uf|regiao)$') FROM staged_flights
