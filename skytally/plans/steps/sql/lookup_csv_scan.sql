-- The airport file's codes and coordinates.
SELECT ident, latitude_deg, longitude_deg FROM airport_csv_load
