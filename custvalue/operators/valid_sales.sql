-- Profiling's valid sales: positive quantity and price only (DuckDB).
SELECT * FROM ({typed_lines}) WHERE Quantity > 0 AND UnitPrice > 0
