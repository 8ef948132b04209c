-- Distinct users over the trailing 30 days, by a plain range join.
WITH u AS (SELECT DISTINCT (timestamp AT TIME ZONE 'UTC')::DATE AS date, user_id FROM usage_events WHERE user_id IS NOT NULL),
d AS (SELECT DISTINCT date FROM u)
SELECT d.date, COUNT(DISTINCT u.user_id)::BIGINT AS mau_30d
FROM d JOIN u ON u.date BETWEEN d.date - 29 AND d.date
GROUP BY d.date
