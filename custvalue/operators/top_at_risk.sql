-- The ten highest-revenue at-risk rows (DuckDB).
SELECT CustomerID, Segment, Recency, Frequency,
       '£' || format('{:,.2f}', round(Monetary, 2)) AS Revenue, RecommendedAction
FROM ({segments})
WHERE Segment IN ('At Risk', 'Cannot Lose Them')
ORDER BY Monetary DESC NULLS LAST, CustomerID
LIMIT 10
