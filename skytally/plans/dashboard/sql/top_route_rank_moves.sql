-- Airport pairs in the top 150 of a year or of the year before, with both ranks.
WITH ranks AS (
    SELECT ano::HUGEINT AS ano, aeroporto_origem_sigla, aeroporto_destino_sigla, min(route_rank) AS r
    FROM annual_routes
    GROUP BY ALL
), earlier AS (
    SELECT * REPLACE (ano + 1 AS ano) FROM ranks
)
SELECT
    ano::BIGINT AS ano, aeroporto_origem_sigla, aeroporto_destino_sigla,
    n.r AS route_rank, e.r AS previous_rank,
    CASE WHEN n.r <= 150 AND e.r <= 150 THEN 'stayed' WHEN n.r <= 150 THEN 'entered' ELSE 'left' END
        AS status
FROM ranks n
FULL JOIN earlier e USING (ano, aeroporto_origem_sigla, aeroporto_destino_sigla)
WHERE least(n.r, e.r) <= 150 AND ano IN (SELECT ano FROM ranks INTERSECT SELECT ano FROM earlier)
