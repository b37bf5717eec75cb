-- What the four data outputs hold, by year.
WITH written AS (
    SELECT
        'rotas_mensal' AS output, ano, total_passageiros_pagos AS paid,
        (origem_lat + origem_lon + destino_lat + destino_lon IS NOT NULL)::INT AS mapped
    FROM top_routes_annual
    UNION ALL
    SELECT 'rotas_empresas', ano, list_sum([e.passageiros_pagos FOR e IN empresas]), NULL
    FROM route_carrier_share
    UNION ALL
    SELECT 'mercado_mensal', ano, total_passageiros_pagos, NULL FROM market_monthly
    UNION ALL
    SELECT 'regional_mensal', ano, total_passageiros_pagos, NULL FROM regional_monthly
)
SELECT
    output, ano, count(*) AS records,
    coalesce(sum(paid), 0)::BIGINT AS paid_passengers,
    sum(mapped)::BIGINT AS with_coordinates
FROM written
GROUP BY ALL
