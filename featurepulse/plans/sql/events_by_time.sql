-- Every row in time order with a stable tie-break, numbered from 1.
SELECT ROW_NUMBER() OVER (ORDER BY timestamp NULLS FIRST, user_id NULLS FIRST, event NULLS FIRST, feature_id NULLS FIRST,
  event_id NULLS FIRST, received_at NULLS FIRST, latency_ms NULLS FIRST, app_version NULLS FIRST, platform NULLS FIRST,
  context NULLS FIRST)::BIGINT AS position, *
FROM usage_events
