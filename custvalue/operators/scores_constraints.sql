-- Key and not-null violations of the stored score table (DuckDB).
SELECT 'primary_key' AS "check",
       (SELECT count(*) FROM (SELECT CustomerID FROM scored_customers WHERE CustomerID IS NOT NULL
                              GROUP BY CustomerID HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'not_null:CustomerID', count(*) FILTER (WHERE CustomerID IS NULL) FROM scored_customers
UNION ALL SELECT 'not_null:Recency', count(*) FILTER (WHERE Recency IS NULL) FROM scored_customers
UNION ALL SELECT 'not_null:Frequency', count(*) FILTER (WHERE Frequency IS NULL) FROM scored_customers
UNION ALL SELECT 'not_null:Monetary', count(*) FILTER (WHERE Monetary IS NULL) FROM scored_customers
UNION ALL SELECT 'not_null:R_Score', count(*) FILTER (WHERE R_Score IS NULL) FROM scored_customers
UNION ALL SELECT 'not_null:F_Score', count(*) FILTER (WHERE F_Score IS NULL) FROM scored_customers
UNION ALL SELECT 'not_null:M_Score', count(*) FILTER (WHERE M_Score IS NULL) FROM scored_customers
UNION ALL SELECT 'not_null:RFM_Score', count(*) FILTER (WHERE RFM_Score IS NULL) FROM scored_customers
UNION ALL SELECT 'not_null:RFM_Segment', count(*) FILTER (WHERE RFM_Segment IS NULL) FROM scored_customers
