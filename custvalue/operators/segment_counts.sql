-- Customers per selection and segment and their share (DuckDB).
WITH c AS (
    SELECT state_id, Segment, count(CustomerID) AS customers FROM ({sliced_rows}) GROUP BY state_id, Segment
)
SELECT state_id, Segment, customers,
       CASE WHEN sum(customers) OVER (PARTITION BY state_id) = 0 THEN 0.0
            ELSE CAST(customers AS DOUBLE) / sum(customers) OVER (PARTITION BY state_id) END AS share
FROM c
