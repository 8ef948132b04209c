-- Rows per feature and action name.
SELECT feature_id, event, COUNT(*)::BIGINT AS events FROM usage_events WHERE feature_id IS NOT NULL GROUP BY ALL
