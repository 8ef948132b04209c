-- Users, rows and first / last UTC day per feature.
SELECT feature_id, COUNT(DISTINCT user_id)::BIGINT AS users, COUNT(*)::BIGINT AS events,
  MIN((timestamp AT TIME ZONE 'UTC')::DATE) AS first_date, MAX((timestamp AT TIME ZONE 'UTC')::DATE) AS last_date
FROM usage_events WHERE feature_id IS NOT NULL GROUP BY ALL
