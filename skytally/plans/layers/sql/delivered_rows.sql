-- The delivered lines that have exactly 38 fields, as raw rows.
SELECT
    line_no,
    delivery_date,
    fields[1] AS empresa_sigla,
    fields[2] AS empresa_nome,
    fields[3] AS empresa_nacionalidade,
    fields[4] AS ano,
    fields[5] AS mes,
    fields[6] AS aeroporto_de_origem_sigla,
    fields[7] AS aeroporto_de_origem_nome,
    fields[8] AS aeroporto_de_origem_uf,
    fields[9] AS aeroporto_de_origem_regiao,
    fields[10] AS aeroporto_de_origem_pais,
    fields[11] AS aeroporto_de_origem_continente,
    fields[12] AS aeroporto_de_destino_sigla,
    fields[13] AS aeroporto_de_destino_nome,
    fields[14] AS aeroporto_de_destino_uf,
    fields[15] AS aeroporto_de_destino_regiao,
    fields[16] AS aeroporto_de_destino_pais,
    fields[17] AS aeroporto_de_destino_continente,
    fields[18] AS natureza,
    fields[19] AS grupo_de_voo,
    fields[20] AS passageiros_pagos,
    fields[21] AS passageiros_gratis,
    fields[22] AS carga_paga_kg,
    fields[23] AS carga_gratis_kg,
    fields[24] AS correio_kg,
    fields[25] AS ask,
    fields[26] AS rpk,
    fields[27] AS atk,
    fields[28] AS rtk,
    fields[29] AS combustivel_litros,
    fields[30] AS distancia_voada_km,
    fields[31] AS decolagens,
    fields[32] AS carga_paga_km,
    fields[33] AS carga_gratis_km,
    fields[34] AS correio_km,
    fields[35] AS assentos,
    fields[36] AS payload,
    fields[37] AS horas_voadas,
    fields[38] AS bagagem_kg
FROM delivery_fields
WHERE len(fields) = 38
