-- Per UTC day and app version: active users, those who met an error, and the share who did not.
SELECT date, app_version, users, error_users, 1 - error_users / users AS error_free_share
FROM (
  SELECT (timestamp AT TIME ZONE 'UTC')::DATE AS date, app_version, COUNT(DISTINCT user_id)::BIGINT AS users,
    COUNT(DISTINCT CASE WHEN event = 'error' THEN user_id END)::BIGINT AS error_users
  FROM usage_events WHERE user_id IS NOT NULL GROUP BY ALL)
