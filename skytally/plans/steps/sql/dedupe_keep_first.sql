-- The list's row that supplies each code's coordinates.
SELECT * FROM listed_airports
