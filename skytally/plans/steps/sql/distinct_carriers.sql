-- Carriers per route-month.
SELECT
    ano, mes, natureza, aeroporto_origem_sigla, aeroporto_origem_nome, aeroporto_origem_uf,
    aeroporto_origem_regiao, aeroporto_origem_pais, aeroporto_destino_sigla,
    aeroporto_destino_nome, aeroporto_destino_uf, aeroporto_destino_regiao,
    aeroporto_destino_pais,
    qtd_empresas
FROM routes_monthly
