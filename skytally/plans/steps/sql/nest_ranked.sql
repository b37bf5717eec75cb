-- The five leaders as one list for each route.
SELECT * EXCLUDE (route_key) FROM route_carrier_share
