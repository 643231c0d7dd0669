-- Returned units with the purchases they take back, worked out unit by unit (DuckDB).
-- Open units form a stack: a purchase adds levels on top, a return removes the highest ones. The unit removed from a
-- level is the one that was last added there.
WITH moves AS (
    SELECT CustomerID, StockCode, InvoiceDate AS moved_at, 0 AS is_return, sum(Quantity)::BIGINT AS units
    FROM ({clean_lines}) WHERE InvoiceDate IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT TRY_CAST(trunc(CustomerID) AS BIGINT), StockCode, strptime(InvoiceDate, '%m/%d/%Y %H:%M'), 1, sum(-Quantity)::BIGINT
    FROM invoice_lines
    WHERE Quantity < 0 AND UnitPrice > 0 AND NOT (CAST(UnitPrice AS VARCHAR) ILIKE '%nan%')
      AND CustomerID IS NOT NULL AND NOT (CAST(CustomerID AS VARCHAR) ILIKE '%nan%')
    GROUP BY ALL
),
returned AS (
    SELECT * FROM moves SEMI JOIN (SELECT CustomerID, StockCode FROM moves WHERE is_return = 1) USING (CustomerID, StockCode)
),
summed AS (
    SELECT *, sum(CASE WHEN is_return = 1 THEN -units ELSE units END)
        OVER (PARTITION BY CustomerID, StockCode ORDER BY moved_at, is_return) AS total
    FROM returned
),
heights AS (
    SELECT *, total - least(0, min(total) OVER (PARTITION BY CustomerID, StockCode ORDER BY moved_at, is_return)) AS height
    FROM summed
),
steps AS (
    SELECT *, coalesce(lag(height) OVER (PARTITION BY CustomerID, StockCode ORDER BY moved_at, is_return), 0) AS before
    FROM heights
),
levels AS (
    SELECT *, unnest(range(least(before, height)::BIGINT, greatest(before, height)::BIGINT)) AS level FROM steps
),
paired AS (
    SELECT *, lag(moved_at) OVER (PARTITION BY CustomerID, StockCode, level ORDER BY moved_at, is_return) AS purchased_at FROM levels
)
SELECT CustomerID, StockCode, moved_at AS returned_at, purchased_at, count(*) AS units
FROM paired WHERE is_return = 1 GROUP BY ALL
UNION ALL
SELECT CustomerID, StockCode, moved_at, NULL, (units - (before - height))::BIGINT
FROM steps WHERE is_return = 1 AND units > before - height
