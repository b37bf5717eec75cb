-- The header of each delivered file, and its later lines by kind.
WITH lines AS (
    SELECT
        *,
        line_no > min(line_no) OVER (PARTITION BY delivery_date) AS later,
        coalesce(len(fields) = 38, false) AS complete,
        line_no IN (SELECT line_no FROM stream_staged_flights) AS usable,
        [lower(f) FOR f IN fields] IS NOT DISTINCT FROM [
            'empresa_sigla', 'empresa_nome', 'empresa_nacionalidade', 'ano', 'mes',
            'aeroporto_de_origem_sigla', 'aeroporto_de_origem_nome', 'aeroporto_de_origem_uf',
            'aeroporto_de_origem_regiao', 'aeroporto_de_origem_pais',
            'aeroporto_de_origem_continente', 'aeroporto_de_destino_sigla',
            'aeroporto_de_destino_nome', 'aeroporto_de_destino_uf',
            'aeroporto_de_destino_regiao', 'aeroporto_de_destino_pais',
            'aeroporto_de_destino_continente', 'natureza', 'grupo_de_voo', 'passageiros_pagos',
            'passageiros_gratis', 'carga_paga_kg', 'carga_gratis_kg', 'correio_kg', 'ask',
            'rpk', 'atk', 'rtk', 'combustivel_litros', 'distancia_voada_km', 'decolagens',
            'carga_paga_km', 'carga_gratis_km', 'correio_km', 'assentos', 'payload',
            'horas_voadas', 'bagagem_kg'
        ] AS is_header
    FROM delivery_fields
), counted AS (
    SELECT
        delivery_date,
        bool_or(is_header AND NOT later) AS header_ok,
        count(*) FILTER (later) AS line_count,
        count(*) FILTER (later AND line = '') AS empty_lines,
        count(*) FILTER (later AND line <> '' AND NOT complete) AS malformed_lines,
        count(*) FILTER (later AND complete AND NOT usable) AS bad_period_lines,
        count(*) FILTER (later AND usable) AS usable_lines
    FROM lines
    GROUP BY delivery_date
)
SELECT *, coalesce(usable_lines < lag(usable_lines) OVER (ORDER BY delivery_date), false) AS shrank
FROM counted
