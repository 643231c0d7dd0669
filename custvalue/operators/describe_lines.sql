-- Summary statistics of the raw numeric and date columns (DuckDB).
WITH long AS (
    SELECT 'Quantity' AS "column", CAST(Quantity AS DOUBLE) AS v FROM invoice_lines
    UNION ALL SELECT 'UnitPrice', CASE WHEN NOT (CAST(UnitPrice AS VARCHAR) ILIKE '%nan%') THEN UnitPrice END FROM invoice_lines
    UNION ALL SELECT 'CustomerID', CASE WHEN NOT (CAST(CustomerID AS VARCHAR) ILIKE '%nan%') THEN CustomerID END FROM invoice_lines
    UNION ALL SELECT 'InvoiceDate', epoch(strptime(InvoiceDate, '%m/%d/%Y %H:%M')) FROM invoice_lines
)
SELECT "column", count(v) AS count, avg(v) AS mean,
       CASE WHEN "column" = 'InvoiceDate' THEN NULL ELSE stddev_samp(v) END AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY "column"
