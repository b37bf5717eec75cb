-- The five leading carriers of each route of the map.
SELECT
    ano, aeroporto_origem_sigla, aeroporto_destino_sigla, route_key,
    list({
        sigla: empresa_sigla,
        nome: empresa_nome,
        passageiros_pagos: coalesce(passageiros_pagos, 0),
        pct: pct
    } ORDER BY place) AS empresas
FROM carrier_shares
WHERE place <= 5
GROUP BY ALL
