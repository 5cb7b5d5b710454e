-- Violations of the six production rules (only FALSE violates).
WITH c AS (SELECT COUNT(*) AS n,
  COUNT(*) FILTER (WHERE NOT (availability_pct BETWEEN 0 AND 1)) AS v1,
  COUNT(*) FILTER (WHERE NOT (performance_pct BETWEEN 0 AND 1)) AS v2,
  COUNT(*) FILTER (WHERE NOT (quality_pct BETWEEN 0 AND 1)) AS v3,
  COUNT(*) FILTER (WHERE NOT (good_units_produced + scrapped_units = total_units_produced)) AS v4,
  COUNT(*) FILTER (WHERE NOT (good_units_produced >= 0 AND scrapped_units >= 0 AND total_units_produced >= 0)) AS v5,
  COUNT(*) FILTER (WHERE NOT (downtime_minutes >= 0)) AS v6 FROM production)
SELECT 'availability_range' AS rule_name, 'availability_pct BETWEEN 0 AND 1' AS predicate, CAST(v1 AS BIGINT) AS violations, CAST(n AS BIGINT) AS checked_rows FROM c
UNION ALL SELECT 'performance_range', 'performance_pct BETWEEN 0 AND 1', v1 * 0 + v2, n FROM c
UNION ALL SELECT 'quality_range', 'quality_pct BETWEEN 0 AND 1', v3, n FROM c
UNION ALL SELECT 'units_balance', 'good_units_produced + scrapped_units = total_units_produced', v4, n FROM c
UNION ALL SELECT 'units_nonnegative', 'good_units_produced >= 0 AND scrapped_units >= 0 AND total_units_produced >= 0', v5, n FROM c
UNION ALL SELECT 'downtime_nonnegative', 'downtime_minutes >= 0', v6, n FROM c
