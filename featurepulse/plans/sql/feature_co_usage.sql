-- Pairs of features used in the same session, and how much more often than by chance.
WITH r AS (
  SELECT user_id, timestamp, feature_id,
    CASE WHEN LAG(timestamp) OVER w IS NULL OR timestamp - LAG(timestamp) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
  FROM usage_events WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY timestamp)),
s AS (
  SELECT user_id, feature_id,
    SUM(opens) OVER (PARTITION BY user_id ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS session
  FROM r),
u AS (SELECT DISTINCT user_id, session, feature_id FROM s WHERE feature_id IS NOT NULL),
n AS (SELECT feature_id, COUNT(*)::BIGINT AS sessions FROM u GROUP BY ALL),
t AS (SELECT COUNT(*) AS total FROM (SELECT DISTINCT user_id, session FROM u)),
p AS (
  SELECT a.feature_id AS feature_a, b.feature_id AS feature_b, COUNT(*)::BIGINT AS sessions_both
  FROM u a JOIN u b ON a.user_id = b.user_id AND a.session = b.session AND a.feature_id < b.feature_id GROUP BY ALL)
SELECT feature_a, feature_b, na.sessions AS sessions_a, nb.sessions AS sessions_b, sessions_both,
  sessions_both * total / (na.sessions::DOUBLE * nb.sessions) AS lift
FROM p JOIN n na ON na.feature_id = feature_a JOIN n nb ON nb.feature_id = feature_b CROSS JOIN t
