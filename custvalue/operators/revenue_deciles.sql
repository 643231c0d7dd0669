-- Customers in tenths by revenue, top tenth first, with revenue shares (DuckDB).
WITH m AS ({customer_metrics}),
ranked AS (
    SELECT Monetary, count(*) OVER () AS n, row_number() OVER (ORDER BY Monetary, CustomerID) AS pos FROM m
),
binned AS (
    SELECT Monetary,
           CAST(11 - CASE WHEN n < 2 THEN 1 ELSE greatest(1, (10 * (pos - 1) + n - 2) // (n - 1)) END AS INTEGER) AS decile
    FROM ranked
),
per AS (SELECT decile, count(*) AS customers, CAST(sum(Monetary) AS DECIMAL(38,4)) AS revenue FROM binned GROUP BY decile)
SELECT decile, customers, revenue,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS revenue_share,
       CAST(sum(revenue) OVER (ORDER BY decile) AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS cumulative_share
FROM per ORDER BY decile
