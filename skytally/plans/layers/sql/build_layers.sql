-- The size of each layer by year.
WITH layers AS (
    SELECT 'staged_flights' AS layer, ano, decolagens, passageiros_pagos FROM staged_flights
    UNION ALL
    SELECT 'routes_monthly', ano, total_decolagens, total_passageiros_pagos FROM routes_monthly
    UNION ALL
    SELECT 'market_monthly', ano, total_decolagens, total_passageiros_pagos FROM market_monthly
)
SELECT
    layer, ano, count(*) AS row_count,
    coalesce(sum(decolagens), 0)::BIGINT AS departures,
    coalesce(sum(passageiros_pagos), 0)::BIGINT AS paid_passengers
FROM layers
GROUP BY ALL
