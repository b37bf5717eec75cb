-- The raw rows whose year and month are integers, renamed, typed and cleaned.
WITH renamed AS (
    SELECT COLUMNS('^(?:(.*)_de(_.*)|(.*))$') AS "\1\2\3" FROM flight_stats
), converted AS (
    SELECT
    '^[\s\v]*([+-]?\d+)[\s\v]*$' AS whole,
    '(?i)^[\s\v]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan)[\s\v]*$' AS number,
    '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$' AS padding,
    * REPLACE (
    try_cast(regexp_extract(ano, whole, 1) AS BIGINT) AS ano,
    try_cast(regexp_extract(mes, whole, 1) AS BIGINT) AS mes,
    nullif(regexp_replace(aeroporto_origem_uf, padding, '', 'g'), '') AS aeroporto_origem_uf,
    nullif(regexp_replace(aeroporto_origem_regiao, padding, '', 'g'), '') AS aeroporto_origem_regiao,
    nullif(regexp_replace(aeroporto_destino_uf, padding, '', 'g'), '') AS aeroporto_destino_uf,
    nullif(regexp_replace(aeroporto_destino_regiao, padding, '', 'g'), '') AS aeroporto_destino_regiao,
    try_cast(regexp_extract(passageiros_pagos, whole, 1) AS BIGINT) AS passageiros_pagos,
    try_cast(regexp_extract(passageiros_gratis, whole, 1) AS BIGINT) AS passageiros_gratis,
    try_cast(regexp_extract(carga_paga_kg, number, 1) AS DOUBLE) AS carga_paga_kg,
    try_cast(regexp_extract(carga_gratis_kg, number, 1) AS DOUBLE) AS carga_gratis_kg,
    try_cast(regexp_extract(correio_kg, number, 1) AS DOUBLE) AS correio_kg,
    try_cast(regexp_extract(ask, number, 1) AS DOUBLE) AS ask,
    try_cast(regexp_extract(rpk, number, 1) AS DOUBLE) AS rpk,
    try_cast(regexp_extract(atk, number, 1) AS DOUBLE) AS atk,
    try_cast(regexp_extract(rtk, number, 1) AS DOUBLE) AS rtk,
    try_cast(regexp_extract(combustivel_litros, number, 1) AS DOUBLE) AS combustivel_litros,
    try_cast(regexp_extract(distancia_voada_km, number, 1) AS DOUBLE) AS distancia_voada_km,
    try_cast(regexp_extract(decolagens, whole, 1) AS BIGINT) AS decolagens,
    try_cast(regexp_extract(carga_paga_km, number, 1) AS DOUBLE) AS carga_paga_km,
    try_cast(regexp_extract(carga_gratis_km, number, 1) AS DOUBLE) AS carga_gratis_km,
    try_cast(regexp_extract(correio_km, number, 1) AS DOUBLE) AS correio_km,
    try_cast(regexp_extract(assentos, whole, 1) AS BIGINT) AS assentos,
    try_cast(regexp_extract(payload, number, 1) AS DOUBLE) AS payload,
    try_cast(regexp_extract(horas_voadas, number, 1) AS DOUBLE) AS horas_voadas,
    try_cast(regexp_extract(bagagem_kg, number, 1) AS DOUBLE) AS bagagem_kg
    )
    FROM renamed
)
SELECT * EXCLUDE (whole, number, padding) FROM converted WHERE ano IS NOT NULL AND mes IS NOT NULL
