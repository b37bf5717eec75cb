-- The runs of consecutive deliveries in which a carrier's monthly totals stayed the same.
WITH totals AS (
    SELECT
        delivery_date,
        struct_pack(ano, mes, natureza, empresa_sigla) AS market,
        {
            total_decolagens: sum(decolagens)::BIGINT,
            total_passageiros_pagos: sum(passageiros_pagos)::BIGINT
        } AS figures
    FROM staged_archive
    GROUP BY ALL
), numbered AS (
    SELECT *, turn - row_number() OVER (PARTITION BY market, figures ORDER BY turn) AS run
    FROM totals
    JOIN deliveries d USING (delivery_date)
), runs AS (
    SELECT
        market, figures, run,
        min(delivery_date) AS valid_from,
        last(next_date ORDER BY turn) AS valid_to
    FROM numbered
    GROUP BY ALL
)
SELECT
    market.*, valid_from, valid_to,
    row_number() OVER (PARTITION BY market ORDER BY valid_from) AS version,
    figures.*
FROM runs
