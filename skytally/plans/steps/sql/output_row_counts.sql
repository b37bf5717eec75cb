-- The records in each data output.
SELECT output, sum(records)::BIGINT AS records FROM dashboard_export GROUP BY output
