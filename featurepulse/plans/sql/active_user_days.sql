-- Distinct (UTC day, user) pairs.
SELECT DISTINCT (timestamp AT TIME ZONE 'UTC')::DATE AS date, user_id FROM usage_events WHERE user_id IS NOT NULL
