-- The staged rows with decimal commas read, codes normalised or filled in, and copies merged.
WITH flight_stats AS (
    SELECT
        COLUMNS('^(empresa_.*|ano|mes|aeroporto_.*|natureza|grupo_de_voo|passageiros_.*)$'),
        regexp_replace(COLUMNS('^(c.*_kg|[ar][spt]k|comb.*|dist.*)$'), comma, '\1.\2') AS "\1",
        decolagens,
        regexp_replace(COLUMNS('^(c.*_km)$'), comma, '\1.\2') AS "\1",
        assentos,
        regexp_replace(COLUMNS('^(payload|horas_voadas|bagagem_kg)$'), comma, '\1.\2') AS "\1",
        len(list_filter(
            list_value(*COLUMNS('^(.*_k[gm]|[ar][spt]k|combustivel_litros|payload|horas_voadas)$')),
            lambda cell: regexp_matches(cell, comma)
        )) > 0 AS had_comma
    FROM (SELECT *, '^([\s\v]*[+-]?\d+),(\d+[\s\v]*)$' AS comma FROM main.flight_stats)
), tidied AS MATERIALIZED (
    SELECT *, nullif(translate(
        regexp_replace(COLUMNS('^(.*)_sigla$'), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ), '') AS "\1"
    FROM staged_flights
), uses AS (
    SELECT ano, 'carrier' AS kind, empresa_nome AS name, empresa AS code FROM tidied
    UNION SELECT ano, 'airport', aeroporto_origem_nome, aeroporto_origem FROM tidied
    UNION SELECT ano, 'airport', aeroporto_destino_nome, aeroporto_destino FROM tidied
), sole AS (
    SELECT ano, kind, name, min(code) AS code
    FROM uses WHERE name <> '' GROUP BY ALL HAVING count(code) = 1
), mended AS (
    SELECT t.* EXCLUDE (empresa, aeroporto_origem, aeroporto_destino) REPLACE (
        coalesce(empresa, c.code) AS empresa_sigla,
        coalesce(aeroporto_origem, o.code) AS aeroporto_origem_sigla,
        coalesce(aeroporto_destino, d.code) AS aeroporto_destino_sigla
    ), [t.empresa_sigla, t.aeroporto_origem_sigla, t.aeroporto_destino_sigla] AS filed
    FROM tidied t
    LEFT JOIN sole c ON c.ano = t.ano AND c.kind = 'carrier' AND c.name = empresa_nome
    LEFT JOIN sole o ON o.ano = t.ano AND o.kind = 'airport' AND o.name = aeroporto_origem_nome
    LEFT JOIN sole d ON d.ano = t.ano AND d.kind = 'airport' AND d.name = aeroporto_destino_nome
)
SELECT * EXCLUDE (had_comma, filed), count(*) AS source_rows,
    count(*) FILTER (had_comma OR filed IS DISTINCT FROM
        [empresa_sigla, aeroporto_origem_sigla, aeroporto_destino_sigla]) AS repaired_rows
FROM mended
GROUP BY ALL
