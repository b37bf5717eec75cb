-- One coordinate pair for each airport code.
SELECT ident, latitude_deg, longitude_deg FROM listed_airports
