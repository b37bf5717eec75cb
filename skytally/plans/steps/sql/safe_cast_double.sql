-- The staged floating-point columns.
SELECT
    carga_paga_kg, carga_gratis_kg, correio_kg, ask, rpk, atk, rtk, combustivel_litros,
    distancia_voada_km, carga_paga_km, carga_gratis_km, correio_km, payload, horas_voadas,
    bagagem_kg
FROM staged_flights
