-- Airports without coordinates, each compared with every listed town.
-- `levenshtein` counts bytes, so both texts are first rewritten with one byte for each character.
WITH missing AS (
    SELECT sigla, nome, coalesce(sum(passageiros_pagos), 0)::BIGINT AS paid_passengers
    FROM airport_dimension a
    JOIN staged_flights f ON sigla IN (aeroporto_origem_sigla, aeroporto_destino_sigla)
    WHERE latitude_deg IS NULL
    GROUP BY ALL
), compared AS (
    SELECT
        sigla, ident, line_no,
        array_to_string(list_sort(list_distinct(split(lower(nome || municipality), ''))), '')
            AS letters,
        array_to_string([chr(i::INT) FOR i IN range(1, length(letters) + 1)], '') AS codes,
        levenshtein(
            translate(lower(nome), letters, codes), translate(lower(municipality), letters, codes)
        ) AS distance
    FROM missing
    JOIN listed_airports l ON abs(length(nome) - length(municipality)) <= 2 AND municipality <> ''
), nearest AS (
    SELECT sigla, ident AS match_ident, distance AS match_distance
    FROM compared
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY sigla ORDER BY distance, line_no) = 1
)
SELECT * FROM missing LEFT JOIN nearest USING (sigla)
