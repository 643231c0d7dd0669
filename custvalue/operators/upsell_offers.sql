-- The five best new products for each customer worth an upsell (DuckDB).
WITH bought AS (SELECT DISTINCT CustomerID, StockCode FROM ({clean_lines})),
chosen AS (SELECT CustomerID FROM ({segments}) WHERE RecommendedAction = 'Reward & Upsell'),
candidate AS (
    SELECT b.CustomerID, companion AS StockCode, max(confidence) AS score
    FROM bought b JOIN chosen USING (CustomerID) JOIN ({product_pairs}) ON product = b.StockCode
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY score DESC, StockCode) AS offer_rank
    FROM candidate ANTI JOIN bought USING (CustomerID, StockCode)
)
SELECT CustomerID, offer_rank, StockCode, score FROM ranked WHERE offer_rank <= 5
