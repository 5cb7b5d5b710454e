-- Issues created in the seven days to 2026-06-30 23:59:59.
SELECT * FROM plant_issues WHERE created_at >= TIMESTAMP '2026-06-23 23:59:59'
