-- Lines the scoring job keeps, typed, with the exact line total (DuckDB).
SELECT
    InvoiceNo,
    StockCode,
    Description,
    Quantity,
    CASE WHEN regexp_full_match(InvoiceDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
         THEN strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS InvoiceDate,
    TRY_CAST(UnitPrice AS DECIMAL(18,4)) AS UnitPrice,
    TRY_CAST(trunc(CustomerID) AS BIGINT) AS CustomerID,
    Country,
    CAST(CAST(Quantity AS DECIMAL(20,0)) * TRY_CAST(UnitPrice AS DECIMAL(18,4)) AS DECIMAL(38,4)) AS TotalPrice
FROM invoice_lines
WHERE CustomerID IS NOT NULL AND NOT (CAST(CustomerID AS VARCHAR) ILIKE '%nan%')
  AND Quantity > 0
  AND UnitPrice IS NOT NULL AND NOT (CAST(UnitPrice AS VARCHAR) ILIKE '%nan%') AND UnitPrice > 0
  AND NOT coalesce(starts_with(InvoiceNo, 'C'), false)
