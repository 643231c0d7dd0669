-- Every at-risk row, highest revenue first (DuckDB).
SELECT CustomerID, Recency, Frequency, Monetary, RFM_Score, RecommendedAction
FROM ({segments})
WHERE Segment IN ('At Risk', 'Cannot Lose Them')
ORDER BY Monetary DESC NULLS LAST, CustomerID
