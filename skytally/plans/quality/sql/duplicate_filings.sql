-- The filings with more than one staged row.
WITH versions AS (
    SELECT *, count(*) AS copies FROM staged_flights GROUP BY ALL
)
SELECT
    empresa_sigla, ano, mes, aeroporto_origem_sigla, aeroporto_destino_sigla, natureza, grupo_voo,
    sum(copies)::BIGINT AS row_count,
    count(*) AS versions,
    coalesce(sum(passageiros_pagos * copies), 0)::BIGINT AS paid_passengers,
    coalesce(sum(passageiros_pagos * copies) - sum(passageiros_pagos), 0)::BIGINT
        AS copied_passengers
FROM versions
GROUP BY ALL
HAVING sum(copies) > 1
