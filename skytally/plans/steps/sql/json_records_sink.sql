-- Paid passengers of each year and origin state.
SELECT ano, aeroporto_origem_uf, sum(total_passageiros_pagos)::BIGINT AS total_passageiros_pagos
FROM regional_monthly
GROUP BY ALL
