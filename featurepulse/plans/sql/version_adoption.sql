-- Active users per UTC day and app version, and their share of the day's active users.
WITH r AS (SELECT (timestamp AT TIME ZONE 'UTC')::DATE AS date, app_version, user_id FROM usage_events WHERE user_id IS NOT NULL),
v AS (SELECT date, app_version, COUNT(DISTINCT user_id)::BIGINT AS users FROM r GROUP BY ALL),
d AS (SELECT date, COUNT(DISTINCT user_id) AS dau FROM r GROUP BY ALL)
SELECT v.date, v.app_version, v.users, v.users / d.dau AS share FROM v JOIN d USING (date)
