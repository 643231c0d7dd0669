-- Ordered pairs of products on at least one in a hundred invoices (DuckDB).
WITH baskets AS (SELECT DISTINCT InvoiceNo, StockCode FROM ({clean_lines}) WHERE InvoiceNo IS NOT NULL),
total AS (SELECT count(DISTINCT InvoiceNo) AS n FROM baskets),
product AS (SELECT StockCode, count(*) AS k FROM baskets GROUP BY 1),
pair AS (
    SELECT a.StockCode AS product, b.StockCode AS companion, count(*) AS invoices
    FROM baskets a JOIN baskets b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode <> b.StockCode
    GROUP BY 1, 2
)
SELECT product, companion, invoices, invoices / n AS support, invoices / p.k AS confidence,
       invoices / p.k / (c.k / n) AS lift
FROM pair, total
JOIN product p ON p.StockCode = product
JOIN product c ON c.StockCode = companion
WHERE 100 * invoices >= n
