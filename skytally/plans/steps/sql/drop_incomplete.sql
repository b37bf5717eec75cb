-- The airport list's rows with a code and both coordinates.
SELECT * FROM airport_list
WHERE ident <> '' AND NOT isnan(latitude_deg) AND NOT isnan(longitude_deg)
