-- Segment sizes at every month end (DuckDB).
SELECT strftime(month, '%Y-%m') AS YearMonth, Segment, count(*) AS customers
FROM ({monthly_segments})
GROUP BY 1, 2
