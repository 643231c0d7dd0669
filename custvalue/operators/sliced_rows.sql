-- Every (selection, kept view row) pair with all view columns (DuckDB).
SELECT s.state_id, v.*
FROM ({segments}) v, slicer_states s
WHERE (s.segments IS NULL OR len(s.segments) = 0 OR list_contains(s.segments, v.Segment))
  AND (s.tiers IS NULL OR len(s.tiers) = 0 OR list_contains(s.tiers, v.RevenueTier))
