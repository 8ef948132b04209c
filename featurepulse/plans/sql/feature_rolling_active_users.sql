-- Distinct users of a feature over the trailing 30 days, by a plain range join.
WITH u AS (SELECT DISTINCT feature_id, (timestamp AT TIME ZONE 'UTC')::DATE AS date, user_id FROM usage_events
           WHERE feature_id IS NOT NULL AND user_id IS NOT NULL),
d AS (SELECT DISTINCT feature_id, date FROM u)
SELECT d.date, d.feature_id, COUNT(DISTINCT u.user_id)::BIGINT AS users_30d
FROM d JOIN u ON u.feature_id = d.feature_id AND u.date BETWEEN d.date - 29 AND d.date
GROUP BY d.date, d.feature_id
