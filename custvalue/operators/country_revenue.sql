-- Valid-sales revenue per country text (DuckDB).
SELECT Country, sum(TotalPrice) AS Revenue FROM ({valid_sales}) WHERE Country IS NOT NULL GROUP BY Country
