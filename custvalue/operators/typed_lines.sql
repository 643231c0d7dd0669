-- Every raw line typed, with line total and calendar month (DuckDB).
SELECT
    InvoiceNo,
    StockCode,
    Description,
    Quantity,
    strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS InvoiceDate,
    CASE WHEN NOT (CAST(UnitPrice AS VARCHAR) ILIKE '%nan%') THEN TRY_CAST(UnitPrice AS DECIMAL(18,4)) END AS UnitPrice,
    CASE WHEN NOT (CAST(CustomerID AS VARCHAR) ILIKE '%nan%') THEN TRY_CAST(trunc(CustomerID) AS BIGINT) END AS CustomerID,
    Country,
    CAST(CAST(Quantity AS DECIMAL(20,0)) * CASE WHEN NOT (CAST(UnitPrice AS VARCHAR) ILIKE '%nan%') THEN TRY_CAST(UnitPrice AS DECIMAL(18,4)) END
         AS DECIMAL(38,4)) AS TotalPrice,
    strftime(strptime(InvoiceDate, '%m/%d/%Y %H:%M'), '%Y-%m') AS YearMonth
FROM invoice_lines
