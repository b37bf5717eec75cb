-- The first complete row of each code in the airport list.
SELECT *
FROM airport_list
WHERE ident <> '' AND NOT isnan(latitude_deg) AND NOT isnan(longitude_deg)
QUALIFY row_number() OVER (PARTITION BY ident ORDER BY line_no) = 1
