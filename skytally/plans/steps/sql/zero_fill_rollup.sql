-- The totals of every annual route.
SELECT * EXCLUDE (load_factor, route_rank) FROM annual_routes
