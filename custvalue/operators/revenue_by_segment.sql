-- Revenue per segment, highest first (DuckDB).
SELECT Segment, CAST(coalesce(sum(Monetary), 0) AS DECIMAL(22,2)) AS Revenue
FROM ({segments}) GROUP BY Segment ORDER BY Revenue DESC, Segment
