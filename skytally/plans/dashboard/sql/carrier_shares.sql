-- Every carrier's passengers, share and place on each route of the map.
WITH carried AS (
    SELECT k.*, empresa_sigla, empresa_nome, sum(passageiros_pagos)::BIGINT AS passageiros_pagos
    FROM staged_flights f
    JOIN top_route_keys k USING (ano, aeroporto_origem_sigla, aeroporto_destino_sigla)
    GROUP BY ALL
)
SELECT
    *,
    passageiros_pagos / nullif(sum(passageiros_pagos) OVER route, 0) AS pct,
    row_number() OVER (route ORDER BY passageiros_pagos DESC, empresa_sigla, empresa_nome) AS place
FROM carried
WINDOW route AS (PARTITION BY ano, aeroporto_origem_sigla, aeroporto_destino_sigla)
