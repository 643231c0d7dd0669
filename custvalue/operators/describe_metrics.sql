-- Summary statistics of the customer metrics, rounded half to even to 2 decimals (DuckDB).
WITH m AS ({customer_metrics}),
long AS (
    SELECT 'Recency' AS metric, CAST(Recency AS DOUBLE) AS v FROM m
    UNION ALL SELECT 'Frequency', CAST(Frequency AS DOUBLE) FROM m
    UNION ALL SELECT 'Monetary', CAST(Monetary AS DOUBLE) FROM m
)
SELECT metric, count(v) AS count, round_even(avg(v), 2) AS mean, round_even(stddev_samp(v), 2) AS std,
       round_even(min(v), 2) AS min, round_even(quantile_cont(v, 0.25), 2) AS p25,
       round_even(quantile_cont(v, 0.5), 2) AS p50, round_even(quantile_cont(v, 0.75), 2) AS p75,
       round_even(max(v), 2) AS max
FROM long GROUP BY metric
