-- Customers per (Segment, RecommendedAction) (DuckDB).
SELECT Segment, RecommendedAction, count(*) AS customers FROM ({segments}) GROUP BY 1, 2
