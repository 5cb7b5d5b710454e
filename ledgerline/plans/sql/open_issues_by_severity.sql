-- Open issues per plant and severity.
SELECT plant_id, severity, CAST(COUNT(*) AS BIGINT) AS open_count FROM plant_issues WHERE status = 'Open' GROUP BY 1, 2
