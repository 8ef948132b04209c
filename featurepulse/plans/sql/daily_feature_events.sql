-- Rows per UTC day and feature.
SELECT (timestamp AT TIME ZONE 'UTC')::DATE AS date, feature_id, COUNT(*)::BIGINT AS events
FROM usage_events WHERE feature_id IS NOT NULL
GROUP BY ALL
