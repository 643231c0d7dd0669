-- Headline figures of a score table (DuckDB).
SELECT count(DISTINCT CustomerID) AS Total_Customers,
       '£' || format('{:,.2f}', round(sum(Monetary), 2)) AS Total_Revenue,
       CAST(round(CAST(sum(Frequency) AS DECIMAL(38,10)) / nullif(count(Frequency), 0), 1) AS DOUBLE) AS Avg_Orders_Per_Customer,
       CAST(round(CAST(sum(Monetary) AS DECIMAL(38,10)) / nullif(count(Monetary), 0), 2) AS DOUBLE) AS Avg_Customer_Revenue
FROM ({segments})
