-- View rows with a picked segment and a picked revenue tier (DuckDB).
SELECT * FROM ({segments})
WHERE Segment IN ('At Risk', 'Hibernating') AND RevenueTier IN ('High Value', 'Mid Value')
