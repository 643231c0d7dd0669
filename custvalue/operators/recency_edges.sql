-- The six linear-interpolated recency quantiles and coinciding edges (DuckDB).
WITH qs AS (SELECT unnest([0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q, unnest(range(6)) AS i),
vals AS (SELECT quantile_cont(Recency, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS edges FROM ({customer_metrics})),
e AS (SELECT qs.q, vals.edges[qs.i + 1] AS edge FROM qs, vals)
SELECT CAST(q AS DOUBLE) AS q, CAST(edge AS DOUBLE) AS edge,
       edge IS NOT NULL AND count(*) OVER (PARTITION BY edge) > 1 AS duplicate
FROM e
