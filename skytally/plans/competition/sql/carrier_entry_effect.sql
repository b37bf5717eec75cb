-- Each entry, set beside all the flying on its route in the year before and after.
WITH entries AS (
    SELECT empresa_sigla, aeroporto_origem_sigla, aeroporto_destino_sigla, min(flown) AS entry_month
    FROM service_months
    GROUP BY ALL
), around AS (
    SELECT
        e.*, s.empresa_sigla AS flier, paid,
        flown < entry_month AS earlier, s.empresa_sigla = e.empresa_sigla AS own
    FROM entries e
    JOIN service_months s USING (aeroporto_origem_sigla, aeroporto_destino_sigla)
    WHERE date_diff('month', entry_month, flown) BETWEEN -12 AND 11
)
SELECT
    empresa_sigla, aeroporto_origem_sigla, aeroporto_destino_sigla, entry_month,
    count(DISTINCT flier) FILTER (earlier) AS incumbents,
    sum(paid) FILTER (earlier)::BIGINT AS passengers_before,
    sum(paid) FILTER (own)::BIGINT AS entrant_after,
    coalesce(sum(paid) FILTER (NOT own AND NOT earlier), 0)::BIGINT AS others_after,
    sum(paid) FILTER (NOT earlier) / nullif(sum(paid) FILTER (earlier), 0) AS market_ratio
FROM around
GROUP BY ALL
HAVING bool_or(earlier)
