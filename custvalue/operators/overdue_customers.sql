-- Customers whose current gap exceeds all earlier ones, and their revenue of the last year (DuckDB).
WITH clean AS ({clean_lines}),
snap AS (SELECT max(InvoiceDate) + INTERVAL 1 DAY AS moment FROM clean),
days AS (SELECT DISTINCT CustomerID, CAST(InvoiceDate AS DATE) AS day FROM clean),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY CustomerID ORDER BY day) AS gap FROM days),
rhythm AS (
    SELECT CustomerID, count(*) AS purchase_days, median(gap) AS typical_gap, max(gap) AS longest_gap,
           CAST((SELECT moment FROM snap) AS DATE) - max(day) AS days_since
    FROM gaps GROUP BY 1 HAVING count(*) >= 2
),
stake AS (SELECT CustomerID, sum(TotalPrice) AS s FROM clean WHERE InvoiceDate >= (SELECT moment FROM snap) - INTERVAL 365 DAY GROUP BY 1)
SELECT CustomerID, purchase_days, typical_gap, longest_gap, days_since, days_since > longest_gap AS overdue,
       coalesce(s, 0) AS revenue_at_stake
FROM rhythm LEFT JOIN stake USING (CustomerID)
