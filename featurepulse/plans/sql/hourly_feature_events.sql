-- Rows per UTC hour and feature.
SELECT timezone('UTC', date_trunc('hour', timestamp AT TIME ZONE 'UTC')) AS hour, feature_id,
  COUNT(*)::BIGINT AS events
FROM usage_events WHERE feature_id IS NOT NULL GROUP BY ALL
