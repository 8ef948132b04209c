-- Per UTC day: active users, and users whose next active day is more than 7
-- days later (or never), known only for days at least 7 days before the last
-- active day.
WITH pairs AS (
  SELECT DISTINCT (timestamp AT TIME ZONE 'UTC')::DATE AS date, user_id FROM usage_events
  WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
), nexts AS (
  SELECT date, user_id, lead(date) OVER (PARTITION BY user_id ORDER BY date) AS next_date FROM pairs
), per_day AS (
  SELECT date, COUNT(*)::BIGINT AS active_users,
    COUNT(*) FILTER (WHERE next_date IS NULL OR next_date - date > 7)::BIGINT AS leaving
  FROM nexts GROUP BY date
)
SELECT date, active_users,
  CASE WHEN date <= (SELECT max(date) FROM pairs) - 7 THEN leaving END AS churned_users,
  CASE WHEN date <= (SELECT max(date) FROM pairs) - 7 THEN leaving / active_users END AS churn_rate
FROM per_day
