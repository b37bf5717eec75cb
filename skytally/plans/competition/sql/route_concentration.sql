-- Competition on each route and year.
WITH carriers AS (
    SELECT
        ano, aeroporto_origem_sigla, aeroporto_destino_sigla, empresa_sigla,
        sum(passageiros_pagos) AS paid
    FROM routed_flights
    WHERE empresa_sigla <> ''
    GROUP BY ALL
    HAVING paid > 0
), shares AS (
    SELECT *, paid / sum(paid) OVER route AS part
    FROM carriers
    WINDOW route AS (PARTITION BY ano, aeroporto_origem_sigla, aeroporto_destino_sigla)
)
SELECT
    ano, aeroporto_origem_sigla, aeroporto_destino_sigla,
    count(*) AS carriers, sum(paid)::BIGINT AS paid_passengers, sum(part * part) AS concentration,
    first(empresa_sigla ORDER BY paid DESC, empresa_sigla) AS leader, max(part) AS leader_share
FROM shares
GROUP BY ALL
