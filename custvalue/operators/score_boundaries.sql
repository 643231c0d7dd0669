-- Per metric and score: customers and the range of values they cover (DuckDB).
WITH s AS ({scores}),
long AS (
    SELECT 'Recency' AS metric, R_Score AS score, CAST(Recency AS DOUBLE) AS value FROM s
    UNION ALL SELECT 'Frequency', F_Score, CAST(Frequency AS DOUBLE) FROM s
    UNION ALL SELECT 'Monetary', M_Score, CAST(Monetary AS DOUBLE) FROM s
)
SELECT metric, CAST(score AS INTEGER) AS score, count(*) AS customers, min(value) AS min_value, max(value) AS max_value
FROM long GROUP BY metric, score
