-- Latest clean line and one day after it (DuckDB).
SELECT max(InvoiceDate) AS last_clean_invoice, max(InvoiceDate) + INTERVAL 1 DAY AS snapshot_date
FROM ({clean_lines})
