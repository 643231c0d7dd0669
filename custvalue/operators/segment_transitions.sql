-- Customers per (segment at the cutoff, segment now) (DuckDB).
WITH now AS (SELECT CustomerID, Segment FROM ({segments})),
past AS (SELECT CustomerID, Segment FROM ({segments_as_of}))
SELECT coalesce(past.Segment, 'New') AS from_segment, now.Segment AS to_segment, count(*) AS customers
FROM now LEFT JOIN past USING (CustomerID)
GROUP BY 1, 2
