-- Open issues with hours open as of 2026-06-30 23:59:59.
SELECT issue_id, plant_id, production_line, issue_type, severity,
       CAST(CASE severity WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 WHEN 'Low' THEN 3 ELSE 4 END AS INTEGER) AS severity_rank,
       description, created_at,
       CAST(date_diff('hour', date_trunc('hour', created_at), TIMESTAMP '2026-06-30 23:00:00') AS BIGINT) AS hours_open
FROM plant_issues WHERE status = 'Open'
