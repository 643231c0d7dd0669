-- Scatter points in four quadrants split at 90 days and 1000 pounds (DuckDB).
SELECT CustomerID, Recency, Frequency, Monetary, Segment,
    CASE
        WHEN Monetary IS NULL OR Recency IS NULL THEN NULL
        WHEN Monetary >= 1000 AND Recency > 90 THEN 'Cannot Lose Them'
        WHEN Monetary >= 1000 THEN 'Champions'
        WHEN Recency > 90 THEN 'At Risk'
        ELSE 'Lost / Hibernating'
    END AS Quadrant
FROM ({segments})
