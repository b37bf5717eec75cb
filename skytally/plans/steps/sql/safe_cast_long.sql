-- The staged integer columns.
SELECT ano, mes, passageiros_pagos, passageiros_gratis, decolagens, assentos FROM staged_flights
