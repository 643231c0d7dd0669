-- Stored score rows compared one by one with fresh scores (DuckDB).
WITH pairs AS (
    SELECT coalesce(s.CustomerID, f.CustomerID) AS CustomerID, s.CustomerID IS NOT NULL AS is_stored,
           f.CustomerID IS NOT NULL AS is_scored, s.Segment AS old_segment, f.Segment AS fresh_segment,
           coalesce(s.Recency = f.Recency, false) AS recency, coalesce(s.Frequency = f.Frequency, false) AS frequency,
           coalesce(s.Monetary = f.Monetary, false) AS monetary, coalesce(s.R_Score = f.R_Score, false) AS r,
           coalesce(s.F_Score = f.F_Score, false) AS f, coalesce(s.M_Score = f.M_Score, false) AS m,
           coalesce(s.RFM_Score = f.RFM_Score, false) AS total, coalesce(s.RFM_Segment = f.RFM_Segment, false) AS code
    FROM ({segments}) s FULL JOIN ({fresh}) f ON s.CustomerID = f.CustomerID
),
checked AS (
    SELECT CustomerID, count_if(is_stored)::BIGINT AS stored_rows, bool_and(is_scored) AS scored,
           concat_ws(',', CASE WHEN NOT bool_and(recency) THEN 'Recency' END,
                     CASE WHEN NOT bool_and(frequency) THEN 'Frequency' END,
                     CASE WHEN NOT bool_and(monetary) THEN 'Monetary' END, CASE WHEN NOT bool_and(r) THEN 'R_Score' END,
                     CASE WHEN NOT bool_and(f) THEN 'F_Score' END, CASE WHEN NOT bool_and(m) THEN 'M_Score' END,
                     CASE WHEN NOT bool_and(total) THEN 'RFM_Score' END,
                     CASE WHEN NOT bool_and(code) THEN 'RFM_Segment' END) AS names,
           CASE WHEN count(DISTINCT old_segment) = 1 THEN min(old_segment) END AS stored_segment,
           min(fresh_segment) AS new_segment
    FROM pairs GROUP BY CustomerID
)
SELECT CustomerID, stored_rows,
       CASE WHEN stored_rows = 0 THEN 'not stored' WHEN NOT scored THEN 'not scored' WHEN names = '' THEN 'equal'
            ELSE 'different' END AS status,
       CASE WHEN stored_rows > 0 AND scored AND names <> '' THEN names END AS differences,
       stored_segment, new_segment
FROM checked
