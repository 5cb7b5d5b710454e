-- Issue count, open issues and mean resolution hours per plant and line.
SELECT plant_id, production_line, CAST(COUNT(*) AS BIGINT) AS issue_count,
       CAST(COUNT(*) FILTER (WHERE status = 'Open') AS BIGINT) AS open_issue_count,
       AVG(CASE WHEN resolved_at IS NOT NULL THEN
           date_diff('hour', date_trunc('hour', created_at), date_trunc('hour', resolved_at)) END)::DOUBLE
         AS avg_resolution_hours
FROM plant_issues GROUP BY plant_id, production_line
