-- Revenue before and after returns, with the tier of each (DuckDB).
WITH back AS (
    SELECT TRY_CAST(trunc(CustomerID) AS BIGINT) AS CustomerID,
           sum(-CAST(Quantity AS DECIMAL(20,0)) * TRY_CAST(UnitPrice AS DECIMAL(18,4))) AS returned
    FROM invoice_lines
    WHERE Quantity < 0 AND UnitPrice > 0 AND NOT (CAST(UnitPrice AS VARCHAR) ILIKE '%nan%') AND CustomerID IS NOT NULL
    GROUP BY 1
),
net AS (
    SELECT CustomerID, Monetary AS gross, coalesce(returned, 0) AS returned, Monetary - coalesce(returned, 0) AS net
    FROM ({customer_metrics}) LEFT JOIN back USING (CustomerID)
)
SELECT *,
       CASE WHEN round_even(gross, 2) >= 5000 THEN 'High Value' WHEN round_even(gross, 2) >= 1000 THEN 'Mid Value' ELSE 'Low Value' END AS RevenueTier,
       CASE WHEN round_even(net, 2) >= 5000 THEN 'High Value' WHEN round_even(net, 2) >= 1000 THEN 'Mid Value' ELSE 'Low Value' END AS net_tier
FROM net
