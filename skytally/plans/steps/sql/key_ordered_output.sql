-- The regional records with their place in the output.
SELECT
    *,
    row_number() OVER (ORDER BY ano, mes, aeroporto_origem_uf, aeroporto_origem_regiao) AS position
FROM regional_monthly
