-- DAU over 30-day rolling users per day with a user.
WITH u AS (SELECT DISTINCT (timestamp AT TIME ZONE 'UTC')::DATE AS date, user_id FROM usage_events WHERE user_id IS NOT NULL),
d AS (SELECT date, COUNT(*)::BIGINT AS dau FROM u GROUP BY date),
m AS (SELECT d.date, COUNT(DISTINCT u.user_id)::BIGINT AS mau_30d FROM d JOIN u ON u.date BETWEEN d.date - 29 AND d.date GROUP BY d.date)
SELECT d.date, d.dau, m.mau_30d, d.dau::DOUBLE / m.mau_30d AS stickiness FROM d JOIN m USING (date)
