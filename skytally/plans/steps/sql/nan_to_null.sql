-- The route mart without NaN and infinities.
SELECT * REPLACE (
    if(isfinite(total_carga_paga_kg), total_carga_paga_kg, NULL) AS total_carga_paga_kg,
    if(isfinite(total_ask), total_ask, NULL) AS total_ask,
    if(isfinite(total_rpk), total_rpk, NULL) AS total_rpk,
    if(isfinite(load_factor), load_factor, NULL) AS load_factor
)
FROM routes_monthly
