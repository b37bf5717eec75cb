-- Each carrier's routes of a year against those of the year before.
WITH flown AS (
    SELECT
        ano::HUGEINT AS ano, empresa_sigla, aeroporto_origem_sigla, aeroporto_destino_sigla,
        coalesce(sum(passageiros_pagos), 0) AS now
    FROM routed_flights
    WHERE empresa_sigla <> '' AND decolagens > 0
    GROUP BY ALL
), earlier AS (
    SELECT * EXCLUDE (now) REPLACE (ano + 1 AS ano), now AS past FROM flown
)
SELECT
    ano::BIGINT AS ano, empresa_sigla,
    count(*) FILTER (past IS NULL) AS opened,
    count(*) FILTER (now IS NULL) AS closed,
    count(now + past) AS kept,
    coalesce(sum(now) FILTER (past IS NULL), 0)::BIGINT AS opened_passengers,
    coalesce(sum(past) FILTER (now IS NULL), 0)::BIGINT AS closed_passengers,
    coalesce(sum(now - past), 0)::BIGINT AS kept_change
FROM flown
NATURAL FULL JOIN earlier
WHERE ano IN (SELECT ano FROM flown INTERSECT SELECT ano FROM earlier)
GROUP BY ALL
