-- The segment view with reporting field types (DuckDB).
SELECT CAST(CustomerID AS BIGINT) AS CustomerID, CAST(Recency AS BIGINT) AS Recency,
       CAST(Frequency AS BIGINT) AS Frequency, CAST(Monetary AS DOUBLE) AS Monetary,
       CAST(R_Score AS BIGINT) AS R_Score, CAST(F_Score AS BIGINT) AS F_Score,
       CAST(M_Score AS BIGINT) AS M_Score, CAST(RFM_Score AS BIGINT) AS RFM_Score,
       RFM_Segment, Segment, CAST(SegmentPriority AS BIGINT) AS SegmentPriority,
       RecommendedAction, RevenueTier
FROM ({segments})
