-- The annual routes that make the cut.
SELECT * FROM annual_routes WHERE route_rank <= 150
