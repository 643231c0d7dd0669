-- Monthly clean revenue per current segment (DuckDB).
WITH clean AS ({clean_lines}), labels AS (SELECT CustomerID, Segment FROM ({segments}))
SELECT strftime(InvoiceDate, '%Y-%m') AS YearMonth, Segment, sum(TotalPrice) AS revenue,
       count(DISTINCT clean.CustomerID) AS customers
FROM clean JOIN labels USING (CustomerID)
GROUP BY 1, 2
