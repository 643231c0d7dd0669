-- The ten lowest customer ids of the score table (DuckDB).
SELECT * FROM ({scores}) ORDER BY CustomerID LIMIT 10
