-- Shape and schema of the raw lines, with Spark's names for the column types (DuckDB).
SELECT column_name AS "column",
       CAST(ordinal_position AS INTEGER) AS position,
       CASE data_type
           WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
           WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type)
       END AS type,
       (SELECT count(*) FROM invoice_lines) AS n_rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'invoice_lines') AS INTEGER) AS n_columns
FROM information_schema.columns
WHERE table_name = 'invoice_lines'
