-- Each carrier's five closest rivals, found by comparing all carriers that share a route.
WITH networks AS (
    SELECT *, count(*) OVER (PARTITION BY ano, empresa_sigla) AS size
    FROM (SELECT DISTINCT ano, empresa_sigla, list_sort([a, b]) AS pair FROM flown_links)
    WHERE empresa_sigla <> ''
), compared AS (
    SELECT
        ano, own.empresa_sigla, other.empresa_sigla AS rival, count(*) AS shared_routes,
        count(*) / (any_value(own.size + other.size) - count(*)) AS overlap
    FROM networks own
    JOIN networks other USING (ano, pair)
    WHERE own.empresa_sigla <> other.empresa_sigla
    GROUP BY ALL
)
SELECT
    ano, empresa_sigla, rival,
    row_number() OVER (PARTITION BY ano, empresa_sigla ORDER BY overlap DESC, rival) AS rival_rank,
    shared_routes, overlap
FROM compared
QUALIFY rival_rank <= 5
