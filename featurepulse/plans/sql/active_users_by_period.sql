-- Distinct users of every period between two active days, per feature and over all rows.
WITH a AS (
  SELECT DISTINCT (timestamp AT TIME ZONE 'UTC')::DATE AS date, user_id, UNNEST([NULL, feature_id]) AS feature_id,
    UNNEST([true, false]) AS overall
  FROM usage_events WHERE user_id IS NOT NULL),
g AS (FROM a WHERE overall OR feature_id IS NOT NULL),
d AS (SELECT DISTINCT overall, feature_id, date FROM g)
SELECT f.feature_id, f.date AS from_date, t.date AS to_date, COUNT(DISTINCT g.user_id)::BIGINT AS users
FROM d f
JOIN d t ON f.overall = t.overall AND f.feature_id IS NOT DISTINCT FROM t.feature_id AND f.date <= t.date
JOIN g ON g.overall = f.overall AND g.feature_id IS NOT DISTINCT FROM f.feature_id AND g.date BETWEEN f.date AND t.date
GROUP BY ALL
