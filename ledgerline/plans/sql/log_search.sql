-- The latest 100 error records of the 24 hours before 2024-01-30.
SELECT event_id, ts, user_id, event_type, value, props FROM events
WHERE ts > TIMESTAMP '2024-01-29 00:00:00' AND event_type IN ('error')
ORDER BY ts DESC, event_id NULLS FIRST, user_id NULLS FIRST, value NULLS FIRST, props NULLS FIRST
LIMIT 100
