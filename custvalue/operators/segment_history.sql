-- Unbroken runs of months in one segment (DuckDB).
WITH monthly AS ({monthly_segments}),
marked AS (
    SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY month)
              - row_number() OVER (PARTITION BY CustomerID, Segment ORDER BY month) AS island
    FROM monthly
),
runs AS (
    SELECT CustomerID, Segment, min(month) AS first, max(month) AS last, count(*) AS months
    FROM marked GROUP BY CustomerID, Segment, island
)
SELECT CustomerID, Segment, strftime(first, '%Y-%m') AS from_month, strftime(last, '%Y-%m') AS to_month, months,
       lag(Segment) OVER (PARTITION BY CustomerID ORDER BY first) AS previous_segment,
       last = (SELECT max(month) FROM monthly) AS is_current
FROM runs
