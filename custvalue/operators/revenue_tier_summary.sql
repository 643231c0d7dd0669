-- Customers and rounded revenue per revenue tier (DuckDB).
SELECT RevenueTier, count(*) AS customers, CAST(coalesce(sum(Monetary), 0) AS DECIMAL(28,2)) AS revenue
FROM ({segments}) GROUP BY RevenueTier
