-- What each year would have lost without each carrier.
WITH services AS MATERIALIZED (
    SELECT ano, mes, empresa_sigla, a, b, sum(greatest(passageiros_pagos, 0)) AS paid,
        greatest(sum(greatest(assentos, 0)) - sum(greatest(passageiros_pagos, 0)), 0) AS spare
    FROM flown_links
    WHERE empresa_sigla <> ''
    GROUP BY ALL
), visits AS (
    SELECT DISTINCT ano, empresa_sigla, unnest([a, b]) AS airport FROM services
), judged AS (
    SELECT *,
        least(paid, (
            SELECT coalesce(sum(spare), 0) FROM services r
            WHERE r.ano = s.ano AND r.mes = s.mes AND r.a = s.a AND r.b = s.b
                AND r.empresa_sigla <> s.empresa_sigla
        )) AS absorbed,
        count(DISTINCT empresa_sigla) OVER (PARTITION BY ano, a, b) = 1 AS alone
    FROM services s
), lone_visits AS (
    SELECT * FROM visits QUALIFY count(*) OVER (PARTITION BY ano, airport) = 1
)
SELECT ano, empresa_sigla,
    sum(paid)::BIGINT AS paid_passengers,
    sum(absorbed)::BIGINT AS absorbed_passengers,
    sum(paid - absorbed)::BIGINT AS stranded_passengers,
    count(DISTINCT (a, b)) FILTER (alone) AS routes_lost,
    (SELECT count(*) FROM lone_visits v WHERE v.ano = j.ano AND v.empresa_sigla = j.empresa_sigla)
        AS airports_lost
FROM judged j
GROUP BY ano, empresa_sigla
