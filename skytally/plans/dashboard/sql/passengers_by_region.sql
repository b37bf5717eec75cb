-- Passengers and share of each region, by year and over all years.
SELECT
    ano, aeroporto_origem_regiao,
    sum(r.total_passageiros)::BIGINT AS total_passageiros,
    sum(r.total_passageiros)
        / nullif(sum(sum(r.total_passageiros)) OVER (PARTITION BY ano), 0) AS share
FROM regional_monthly r
WHERE aeroporto_origem_regiao IS NOT NULL
GROUP BY aeroporto_origem_regiao, ROLLUP (ano)
