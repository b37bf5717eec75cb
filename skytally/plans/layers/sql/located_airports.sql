-- The airports whose coordinates are on the globe.
SELECT *, radians(latitude_deg) AS north, radians(longitude_deg) AS east
FROM airport_coordinates
WHERE latitude_deg BETWEEN -90 AND 90 AND longitude_deg BETWEEN -180 AND 180
