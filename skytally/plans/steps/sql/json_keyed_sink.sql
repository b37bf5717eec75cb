-- The members of the object from route key to carriers.
SELECT route_key, empresas FROM route_carrier_share
