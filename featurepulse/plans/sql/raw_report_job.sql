-- Headline counts straight from raw events.
SELECT COUNT(DISTINCT (timestamp AT TIME ZONE 'UTC')::DATE)::BIGINT AS days, COUNT(*)::BIGINT AS events,
  COUNT(DISTINCT user_id)::BIGINT AS unique_users, COUNT(DISTINCT feature_id)::BIGINT AS features
FROM usage_events
