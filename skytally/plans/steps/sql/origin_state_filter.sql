-- The route-months that reach the regional product.
SELECT * FROM routes_monthly WHERE aeroporto_origem_uf <> ''
