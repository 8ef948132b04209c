-- Stored events summed per feature over every rollup row.
SELECT feature_id, SUM(events)::BIGINT AS events FROM daily_rollups WHERE feature_id IS NOT NULL GROUP BY ALL
