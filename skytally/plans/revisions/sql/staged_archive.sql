-- The staged rows of every archived delivery, with the key of their filing as one value.
WITH flight_stats AS (SELECT * FROM stats_archive)
SELECT
    *,
    struct_pack(
        empresa_sigla, ano, mes, aeroporto_origem_sigla, aeroporto_destino_sigla,
        natureza, grupo_voo
    ) AS filing
FROM staged_flights
