-- The years and airport pairs on the map.
SELECT * EXCLUDE (route_key) FROM top_route_keys
