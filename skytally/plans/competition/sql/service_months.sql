-- The months in which each carrier flew each directed route.
SELECT
    empresa_sigla, aeroporto_origem_sigla, aeroporto_destino_sigla, make_date(ano, mes, 1) AS flown,
    sum(decolagens) AS departures, coalesce(sum(passageiros_pagos), 0) AS paid
FROM routed_flights
WHERE empresa_sigla <> '' AND decolagens > 0 AND ano BETWEEN 2000 AND 2099 AND mes BETWEEN 1 AND 12
GROUP BY ALL
