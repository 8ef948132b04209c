-- Days, events and features over all stored rollup rows.
SELECT COUNT(DISTINCT date)::BIGINT AS days, COALESCE(SUM(events), 0)::BIGINT AS total_events,
  COUNT(DISTINCT feature_id)::BIGINT AS features FROM daily_rollups
