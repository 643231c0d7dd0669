-- Revenue of each segment in the months after the cutoff (DuckDB).
WITH label AS (SELECT CustomerID, Segment FROM ({segments_as_of})),
later AS (SELECT CustomerID, date_trunc('month', InvoiceDate) AS month, TotalPrice FROM ({clean_lines}) WHERE InvoiceDate >= {cutoff}),
months AS (
    SELECT unnest(generate_series(date_trunc('month', {cutoff}), (SELECT max(month) FROM later), INTERVAL 1 MONTH)) AS month
),
sizes AS (SELECT Segment, count(*) AS customers FROM label GROUP BY 1),
spent AS (
    SELECT Segment, month, count(DISTINCT CustomerID) AS active_customers, sum(TotalPrice) AS revenue
    FROM later JOIN label USING (CustomerID) GROUP BY 1, 2
)
SELECT Segment, strftime(month, '%Y-%m') AS YearMonth, customers, coalesce(active_customers, 0) AS active_customers,
       coalesce(revenue, 0) AS revenue,
       CAST(sum(coalesce(revenue, 0)) OVER (PARTITION BY Segment ORDER BY month) AS DOUBLE) / customers AS cumulative_per_customer
FROM sizes CROSS JOIN months LEFT JOIN spent USING (Segment, month)
