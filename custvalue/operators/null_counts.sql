-- Missing values per raw column; NaN counts for the floating columns (DuckDB).
SELECT 'InvoiceNo' AS "column", count(*) FILTER (WHERE InvoiceNo IS NULL) AS n_missing FROM invoice_lines
UNION ALL SELECT 'StockCode', count(*) FILTER (WHERE StockCode IS NULL) FROM invoice_lines
UNION ALL SELECT 'Description', count(*) FILTER (WHERE Description IS NULL) FROM invoice_lines
UNION ALL SELECT 'Quantity', count(*) FILTER (WHERE Quantity IS NULL) FROM invoice_lines
UNION ALL SELECT 'InvoiceDate', count(*) FILTER (WHERE InvoiceDate IS NULL) FROM invoice_lines
UNION ALL SELECT 'UnitPrice', count(*) FILTER (WHERE UnitPrice IS NULL OR (CAST(UnitPrice AS VARCHAR) ILIKE '%nan%')) FROM invoice_lines
UNION ALL SELECT 'CustomerID', count(*) FILTER (WHERE CustomerID IS NULL OR (CAST(CustomerID AS VARCHAR) ILIKE '%nan%')) FROM invoice_lines
UNION ALL SELECT 'Country', count(*) FILTER (WHERE Country IS NULL) FROM invoice_lines
