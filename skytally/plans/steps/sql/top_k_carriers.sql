-- The five leaders of each route of the map.
SELECT * EXCLUDE (route_key) FROM carrier_shares WHERE place <= 5
