-- Rows per non-null feature.
SELECT feature_id, COUNT(*)::BIGINT AS events FROM usage_events WHERE feature_id IS NOT NULL GROUP BY ALL
