-- Rows left after each scoring rule, in order (DuckDB).
WITH f AS (
    SELECT
        count(*) AS n0,
        count(*) FILTER (WHERE c1) AS n1,
        count(*) FILTER (WHERE c1 AND c2) AS n2,
        count(*) FILTER (WHERE c1 AND c2 AND c3) AS n3,
        count(*) FILTER (WHERE c1 AND c2 AND c3 AND c4) AS n4
    FROM (
        SELECT CustomerID IS NOT NULL AND NOT (CAST(CustomerID AS VARCHAR) ILIKE '%nan%') AS c1,
               coalesce(Quantity > 0, false) AS c2,
               coalesce(NOT (CAST(UnitPrice AS VARCHAR) ILIKE '%nan%') AND UnitPrice > 0, false) AS c3,
               NOT coalesce(starts_with(InvoiceNo, 'C'), false) AS c4
        FROM invoice_lines
    )
),
steps AS (
    SELECT 0 AS step, 'raw' AS rule, n0 AS rows_left, 0 AS rows_removed, n0 AS total FROM f
    UNION ALL SELECT 1, 'no_customer', n1, n0 - n1, n0 FROM f
    UNION ALL SELECT 2, 'non_positive_quantity', n2, n1 - n2, n0 FROM f
    UNION ALL SELECT 3, 'non_positive_price', n3, n2 - n3, n0 FROM f
    UNION ALL SELECT 4, 'cancelled', n4, n3 - n4, n0 FROM f
)
SELECT CAST(step AS INTEGER) AS step, rule, CAST(rows_left AS BIGINT) AS rows_left,
       CAST(rows_removed AS BIGINT) AS rows_removed,
       CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * rows_removed / total END AS pct_removed
FROM steps
