-- Each airport's latest and commonest name and place.
WITH mentions AS (
    SELECT ano, mes, COLUMNS('aeroporto_origem_(.*)') AS "\1" FROM staged_flights
    UNION ALL
    SELECT ano, mes, COLUMNS('aeroporto_destino_(.*)') FROM staged_flights
), counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY sigla, ano, mes, nome) AS n_nome,
        count(*) OVER (PARTITION BY sigla, ano, mes, uf) AS n_uf,
        count(*) OVER (PARTITION BY sigla, ano, mes, regiao) AS n_regiao,
        count(*) OVER (PARTITION BY sigla, ano, mes, pais) AS n_pais
    FROM mentions
    WHERE sigla <> ''
)
SELECT
    sigla,
    first(nome ORDER BY ano DESC, mes DESC, n_nome DESC, nome) FILTER (nome <> '') AS nome,
    first(uf ORDER BY ano DESC, mes DESC, n_uf DESC, uf) FILTER (uf <> '') AS uf,
    first(regiao ORDER BY ano DESC, mes DESC, n_regiao DESC, regiao) FILTER (regiao <> '')
        AS regiao,
    first(pais ORDER BY ano DESC, mes DESC, n_pais DESC, pais) FILTER (pais <> '') AS pais,
    count(DISTINCT nullif(nome, '')) AS spellings,
    min(ano) AS first_year, max(ano) AS last_year,
    latitude_deg, longitude_deg
FROM counted
LEFT JOIN airport_coordinates c ON ident = sigla
GROUP BY ALL
