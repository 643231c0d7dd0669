-- Per-customer last purchase, recency, distinct invoices and exact revenue (DuckDB).
WITH clean AS ({clean_lines}),
snap AS (SELECT max(InvoiceDate) + INTERVAL 1 DAY AS s FROM clean)
SELECT CustomerID,
       max(InvoiceDate) AS LastPurchaseDate,
       CAST(floor(epoch(any_value(snap.s) - max(InvoiceDate)) / 86400) AS INTEGER) AS Recency,
       CAST(count(DISTINCT InvoiceNo) AS INTEGER) AS Frequency,
       sum(TotalPrice) AS Monetary
FROM clean, snap
GROUP BY CustomerID
