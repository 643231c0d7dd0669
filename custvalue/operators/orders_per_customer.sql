-- Distinct invoices per customer over valid sales (DuckDB).
SELECT CustomerID, count(DISTINCT InvoiceNo) AS Frequency
FROM ({valid_sales}) WHERE CustomerID IS NOT NULL GROUP BY CustomerID
