-- Global position by (Monetary, CustomerID) (DuckDB).
SELECT CustomerID, Monetary, row_number() OVER (ORDER BY Monetary, CustomerID) AS monetary_rank
FROM ({customer_metrics})
