-- One record for each route and year, with its months and its carriers.
WITH entries AS (
    SELECT
        ano, aeroporto_origem_sigla, aeroporto_destino_sigla, mes, empresa_sigla,
        grouping(mes) = 0 AS is_month,
        if(isfinite(sum(ask)), sum(ask), NULL) AS total_ask,
        if(isfinite(sum(rpk)), sum(rpk), NULL) AS total_rpk,
        if(isfinite(sum(rpk) / sum(ask)), sum(rpk) / sum(ask), NULL) AS load_factor
    FROM routed_flights
    GROUP BY ano, aeroporto_origem_sigla, aeroporto_destino_sigla, GROUPING SETS (mes, empresa_sigla)
)
SELECT
    ano, aeroporto_origem_sigla, aeroporto_destino_sigla,
    ano || '|' || aeroporto_origem_sigla || '|' || aeroporto_destino_sigla AS route_key,
    list(struct_pack(mes, total_ask, total_rpk, load_factor) ORDER BY mes)
        FILTER (is_month) AS months,
    list(struct_pack(empresa_sigla, total_ask, total_rpk, load_factor) ORDER BY empresa_sigla)
        FILTER (NOT is_month) AS carriers
FROM entries
GROUP BY ALL
