-- The latest five records of every emitter.
SELECT user_id, CAST(rank AS INTEGER) AS rank, event_id, ts, event_type, value, props FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id NULLS FIRST, event_type NULLS FIRST,
                               value NULLS FIRST, props NULLS FIRST) AS rank
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL) WHERE rank <= 5
