-- The newest delivered file's raw rows.
SELECT * FROM raw_reload
