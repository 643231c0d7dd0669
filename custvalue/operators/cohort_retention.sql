-- Monthly cohorts by first clean purchase and their active customers per later month (DuckDB).
WITH active AS (
    SELECT DISTINCT CustomerID, date_trunc('month', InvoiceDate) AS m FROM ({clean_lines})
),
cohorts AS (SELECT CustomerID, min(m) AS c FROM active GROUP BY CustomerID),
counts AS (
    SELECT c, CAST(date_diff('month', c, m) AS INTEGER) AS MonthsSince, count(*) AS customers
    FROM active JOIN cohorts USING (CustomerID) GROUP BY 1, 2
)
SELECT strftime(counts.c, '%Y-%m') AS CohortMonth, counts.MonthsSince, counts.customers,
       sizes.customers AS cohort_size, CAST(counts.customers AS DOUBLE) / sizes.customers AS retention
FROM counts JOIN counts sizes ON sizes.c = counts.c AND sizes.MonthsSince = 0
