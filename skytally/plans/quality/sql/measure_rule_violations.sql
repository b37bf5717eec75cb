-- How often each carrier breaks each plausibility rule in a year.
WITH tested AS (
    SELECT
        ano, empresa_sigla,
        mes NOT BETWEEN 1 AND 12 AS bad_month,
        len([x FOR x IN [
            passageiros_pagos, passageiros_gratis, carga_paga_kg, carga_gratis_kg, correio_kg,
            ask, rpk, atk, rtk, combustivel_litros, distancia_voada_km, decolagens,
            carga_paga_km, carga_gratis_km, correio_km, assentos, payload, horas_voadas,
            bagagem_kg
        ] IF isfinite(x) AND x < 0]) > 0 AS negative_figure,
        passageiros_pagos > assentos AS passengers_over_seats,
        isfinite(rpk) AND isfinite(ask) AND rpk > ask AS rpk_over_ask,
        isfinite(rtk) AND isfinite(atk) AND rtk > atk AS rtk_over_atk,
        passageiros_pagos > 0 AND decolagens = 0 AS traffic_without_flights
    FROM staged_flights
)
SELECT
    ano, empresa_sigla, rule,
    count(*) FILTER (broken) AS violations,
    count(*) FILTER (broken) / count(*) AS share
FROM tested
UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE (ano, empresa_sigla))))
GROUP BY ALL
HAVING bool_or(broken)
