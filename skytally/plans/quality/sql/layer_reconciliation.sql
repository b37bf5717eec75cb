-- Each month's paid passengers in the three products, and what falls between them.
WITH parts AS (
    SELECT ano, mes, 'market' AS part, total_passageiros_pagos AS paid FROM market_monthly
    UNION ALL
    SELECT ano, mes, 'routes', total_passageiros_pagos FROM routes_monthly
    UNION ALL
    SELECT ano, mes, 'regional', total_passageiros_pagos FROM regional_monthly
    UNION ALL
    SELECT ano, mes, 'no endpoint', passageiros_pagos FROM staged_flights
    WHERE coalesce(aeroporto_origem_sigla, '') = '' OR coalesce(aeroporto_destino_sigla, '') = ''
    UNION ALL
    SELECT ano, mes, 'no state', total_passageiros_pagos FROM routes_monthly
    WHERE aeroporto_origem_uf IS NULL
    UNION ALL
    SELECT ano, mes, 'no total', total_passageiros_pagos FROM routes_monthly
    WHERE total_passageiros IS NULL
)
SELECT
    ano, mes,
    coalesce(sum(paid) FILTER (part = 'market'), 0)::BIGINT AS market_paid,
    coalesce(sum(paid) FILTER (part = 'routes'), 0)::BIGINT AS routes_paid,
    coalesce(sum(paid) FILTER (part = 'regional'), 0)::BIGINT AS regional_paid,
    coalesce(sum(paid) FILTER (part = 'no endpoint'), 0)::BIGINT AS without_endpoint,
    coalesce(sum(paid) FILTER (part = 'no state'), 0)::BIGINT AS without_state,
    coalesce(sum(paid) FILTER (part = 'no total'), 0)::BIGINT AS missing_from_total
FROM parts
GROUP BY ALL
