-- The five dashboard measures for every slicer selection (DuckDB).
WITH v AS ({segments}),
pairs AS (
    SELECT s.state_id, v.*,
        (s.segments IS NULL OR len(s.segments) = 0 OR list_contains(s.segments, v.Segment)) AS seg_ok,
        (s.tiers IS NULL OR len(s.tiers) = 0 OR list_contains(s.tiers, v.RevenueTier)) AS tier_ok
    FROM v, slicer_states s
),
m AS (
    SELECT state_id,
        sum(Monetary) FILTER (WHERE seg_ok AND tier_ok) AS tr,
        count(DISTINCT CustomerID) FILTER (WHERE seg_ok AND tier_ok) AS tc,
        avg(Monetary) FILTER (WHERE seg_ok AND tier_ok) AS ar,
        sum(Monetary) FILTER (WHERE tier_ok AND Segment IN ('At Risk', 'Cannot Lose Them', 'Hibernating')) AS rr,
        count(*) FILTER (WHERE tier_ok AND Segment IN ('At Risk', 'Cannot Lose Them', 'Hibernating')) AS rn,
        count(*) FILTER (WHERE seg_ok AND tier_ok) AS pn
    FROM pairs GROUP BY state_id
)
SELECT s.state_id,
       CAST(coalesce(tr, 0) AS DECIMAL(22,2)) AS total_revenue,
       CAST(coalesce(tc, 0) AS BIGINT) AS total_customers,
       CAST(ar AS DOUBLE) AS avg_customer_revenue,
       CAST(coalesce(rr, 0) AS DECIMAL(22,2)) AS at_risk_revenue,
       CASE WHEN coalesce(pn, 0) = 0 THEN 0.0 ELSE CAST(rn AS DOUBLE) / pn END AS pct_at_risk
FROM slicer_states s LEFT JOIN m USING (state_id)
