-- Archived versus recomputed daily event counts per day and feature.
WITH a AS (SELECT date, feature_id, MAX(events) AS archived_events FROM daily_rollups GROUP BY ALL),
c AS (SELECT (timestamp AT TIME ZONE 'UTC')::DATE AS date, feature_id, COUNT(*) AS computed_events FROM usage_events WHERE feature_id IS NOT NULL GROUP BY ALL)
SELECT COALESCE(a.date, c.date) AS date, COALESCE(a.feature_id, c.feature_id) AS feature_id,
  a.archived_events::BIGINT AS archived_events, c.computed_events::BIGINT AS computed_events,
  CASE WHEN c.computed_events IS NULL THEN 'only_archived' WHEN a.archived_events IS NULL THEN 'only_computed'
       WHEN a.archived_events = c.computed_events THEN 'match' ELSE 'differs' END AS status
FROM a FULL OUTER JOIN c ON a.date = c.date AND a.feature_id = c.feature_id
