-- Every carrier's share of each route of the map.
SELECT * EXCLUDE (route_key, place) FROM carrier_shares
