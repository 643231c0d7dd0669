-- Segment revenue per selection over the unfiltered total (DuckDB).
WITH total AS (SELECT sum(Monetary) AS t FROM ({segments})),
c AS (SELECT state_id, Segment, coalesce(sum(Monetary), 0) AS r FROM ({sliced_rows}) GROUP BY state_id, Segment)
SELECT state_id, Segment, CASE WHEN coalesce(t, 0) = 0 THEN 0.0 ELSE CAST(r AS DOUBLE) / CAST(t AS DOUBLE) END AS revenue_share
FROM c, total
