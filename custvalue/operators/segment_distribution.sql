-- Rows per segment with percentage and means, half away from zero on exact values (DuckDB).
WITH g AS (
    SELECT Segment, SegmentPriority, count(*) AS c,
           sum(Monetary) AS ms, count(Monetary) AS mn,
           sum(Recency) AS rs, count(Recency) AS rn,
           sum(Frequency) AS fs, count(Frequency) AS fn
    FROM ({segments}) GROUP BY Segment, SegmentPriority
)
SELECT Segment, c AS CustomerCount,
       CAST(round(CAST(c AS DECIMAL(38,10)) * 100 / sum(c) OVER (), 2) AS DOUBLE) AS Percentage,
       CAST(round(CAST(ms AS DECIMAL(38,10)) / nullif(mn, 0), 2) AS DOUBLE) AS Avg_Monetary,
       CAST(round(CAST(rs AS DECIMAL(38,10)) / nullif(rn, 0), 0) AS DOUBLE) AS Avg_Recency,
       CAST(round(CAST(fs AS DECIMAL(38,10)) / nullif(fn, 0), 1) AS DOUBLE) AS Avg_Frequency
FROM g ORDER BY SegmentPriority
