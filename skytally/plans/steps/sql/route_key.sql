-- The years and airport pairs on the map, with their keys as text.
SELECT * FROM top_route_keys
