-- Records meeting both the INFO emit and the WARN store threshold.
WITH s AS (SELECT *, CASE event_type WHEN 'view' THEN 'DEBUG' WHEN 'click' THEN 'INFO' WHEN 'signup' THEN 'INFO'
                      WHEN 'purchase' THEN 'WARN' WHEN 'error' THEN 'ERROR' END AS severity FROM events)
SELECT event_id, ts, user_id, event_type, severity, value, props FROM s
WHERE CASE severity WHEN 'DEBUG' THEN 1 WHEN 'INFO' THEN 2 WHEN 'WARN' THEN 3 WHEN 'ERROR' THEN 4 WHEN 'FATAL' THEN 5 END >= 3
