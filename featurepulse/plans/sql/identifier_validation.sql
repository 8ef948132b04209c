-- Rows per landed file with a null or empty identifier.
SELECT source_file,
  COUNT(*) FILTER (WHERE user_id IS NULL OR length(user_id) = 0)::BIGINT AS bad_user_id,
  COUNT(*) FILTER (WHERE event IS NULL OR length(event) = 0)::BIGINT AS bad_event,
  COUNT(*) FILTER (WHERE feature_id IS NULL OR length(feature_id) = 0)::BIGINT AS bad_feature_id
FROM event_log_rows GROUP BY source_file
