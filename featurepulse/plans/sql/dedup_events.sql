-- The first received delivery of each event id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at, timestamp NULLS FIRST, user_id NULLS FIRST,
    event NULLS FIRST, feature_id NULLS FIRST, latency_ms NULLS FIRST, app_version NULLS FIRST, platform NULLS FIRST,
    context NULLS FIRST) AS rn
  FROM usage_events)
WHERE rn = 1
