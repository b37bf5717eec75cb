-- Each carrier's count on a route beside the count that a list would show.
SELECT *, coalesce(passageiros_pagos, 0) AS listed FROM grouped_sum
