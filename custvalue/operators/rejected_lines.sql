-- Raw lines the scoring job drops, charged to the first rule they fail (DuckDB).
SELECT * FROM (
    SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
        CASE
            WHEN CustomerID IS NULL OR (CAST(CustomerID AS VARCHAR) ILIKE '%nan%') THEN 'no_customer'
            WHEN Quantity IS NULL OR Quantity <= 0 THEN 'non_positive_quantity'
            WHEN UnitPrice IS NULL OR (CAST(UnitPrice AS VARCHAR) ILIKE '%nan%') OR UnitPrice <= 0 THEN 'non_positive_price'
            WHEN starts_with(InvoiceNo, 'C') THEN 'cancelled'
        END AS rule,
        CAST(CASE
            WHEN CustomerID IS NULL OR (CAST(CustomerID AS VARCHAR) ILIKE '%nan%') THEN 1
            WHEN Quantity IS NULL OR Quantity <= 0 THEN 2
            WHEN UnitPrice IS NULL OR (CAST(UnitPrice AS VARCHAR) ILIKE '%nan%') OR UnitPrice <= 0 THEN 3
            WHEN starts_with(InvoiceNo, 'C') THEN 4
        END AS INTEGER) AS rule_step
    FROM invoice_lines
) WHERE rule_step IS NOT NULL
