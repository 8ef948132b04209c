-- First-time and returning users per day.
WITH u AS (SELECT DISTINCT (timestamp AT TIME ZONE 'UTC')::DATE AS date, user_id FROM usage_events WHERE user_id IS NOT NULL),
f AS (SELECT user_id, MIN(date) AS first_date FROM u GROUP BY user_id)
SELECT date, COUNT(*) FILTER (WHERE date = first_date)::BIGINT AS new_users,
  COUNT(*) FILTER (WHERE date > first_date)::BIGINT AS returning_users
FROM u JOIN f USING (user_id) GROUP BY date
