-- Features by row count, most used first, ties by feature_id.
SELECT ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, feature_id ASC)::BIGINT AS position,
  feature_id, COUNT(*)::BIGINT AS events
FROM usage_events WHERE feature_id IS NOT NULL GROUP BY feature_id
