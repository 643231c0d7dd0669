-- Customers per score cell with the cell's labels (DuckDB).
SELECT R_Score, F_Score, M_Score, any_value(RFM_Segment) AS RFM_Segment, any_value(Segment) AS Segment,
       any_value(SegmentPriority) AS SegmentPriority, any_value(RecommendedAction) AS RecommendedAction,
       count(*) AS customers
FROM ({segments}) GROUP BY 1, 2, 3
