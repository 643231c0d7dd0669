-- The four formatted dashboard cards (DuckDB).
SELECT '£' || format('{:,.0f}', round(coalesce(sum(Monetary), 0), 0)) AS total_revenue,
       count(DISTINCT CustomerID) AS total_customers,
       '£' || format('{:,.2f}', round(CAST(sum(Monetary) AS DECIMAL(38,10)) / nullif(count(Monetary), 0), 2)) AS avg_customer_revenue,
       '£' || format('{:,.2f}', round(coalesce(sum(Monetary) FILTER (WHERE Segment IN ('At Risk', 'Cannot Lose Them', 'Hibernating')), 0), 2)) AS at_risk_revenue
FROM ({segments})
