-- The raw table under the staged column names.
SELECT COLUMNS('^(?:(.*)_de(_.*)|(.*))$') AS "\1\2\3" FROM flight_stats
