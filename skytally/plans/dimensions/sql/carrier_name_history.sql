-- The runs of reported months in which a carrier code kept its name.
WITH named AS (
    SELECT empresa_sigla, make_date(ano, mes, 1) AS filed, empresa_nome
    FROM staged_flights
    WHERE empresa_sigla <> '' AND empresa_nome <> ''
        AND ano BETWEEN 2000 AND 2099 AND mes BETWEEN 1 AND 12
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY empresa_sigla, filed ORDER BY count(*) DESC, empresa_nome
    ) = 1
), numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY empresa_sigla ORDER BY filed)
            - row_number() OVER (PARTITION BY empresa_sigla, empresa_nome ORDER BY filed) AS run
    FROM named
)
SELECT
    empresa_sigla, min(filed) AS valid_from, empresa_nome,
    lead(min(filed)) OVER (PARTITION BY empresa_sigla ORDER BY min(filed)) AS valid_to,
    count(*) AS months
FROM numbered
GROUP BY empresa_sigla, empresa_nome, run
