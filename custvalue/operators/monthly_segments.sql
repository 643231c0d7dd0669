-- Every customer's segment at every month end, scoring all history before each cutoff (DuckDB).
WITH clean AS ({clean_lines}),
bounds AS (
    SELECT date_trunc('month', min(InvoiceDate)) + INTERVAL 1 MONTH AS first_cut,
           date_trunc('month', max(InvoiceDate)) + INTERVAL 1 MONTH AS last_cut
    FROM clean
),
cutoffs AS (SELECT unnest(generate_series(first_cut, last_cut, INTERVAL 1 MONTH)) AS cutoff FROM bounds),
totals AS (
    SELECT cutoff, CustomerID, max(InvoiceDate) AS last, count(DISTINCT InvoiceNo) AS f, sum(TotalPrice) AS m
    FROM clean JOIN cutoffs ON clean.InvoiceDate < cutoffs.cutoff
    GROUP BY cutoff, CustomerID
),
metrics AS (
    SELECT *, CAST(floor(epoch(max(last) OVER (PARTITION BY cutoff) + INTERVAL 1 DAY - last) / 86400) AS INTEGER) AS recency
    FROM totals
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY cutoff) AS n,
           rank() OVER (PARTITION BY cutoff ORDER BY recency) AS rpos,
           row_number() OVER (PARTITION BY cutoff ORDER BY f, CustomerID) AS fpos,
           row_number() OVER (PARTITION BY cutoff ORDER BY m, CustomerID) AS mpos
    FROM metrics
),
scored AS (
    SELECT cutoff, CustomerID,
           6 - CASE WHEN n < 2 THEN 1 ELSE greatest(1, (5 * (rpos - 1) + n - 2) // (n - 1)) END AS R_Score,
           CASE WHEN n < 2 THEN 1 ELSE greatest(1, (5 * (fpos - 1) + n - 2) // (n - 1)) END AS F_Score,
           CASE WHEN n < 2 THEN 1 ELSE greatest(1, (5 * (mpos - 1) + n - 2) // (n - 1)) END AS M_Score,
           m AS Monetary
    FROM ranked
)
SELECT CustomerID, cutoff - INTERVAL 1 MONTH AS month, Segment FROM ({segment_labels_scored})
