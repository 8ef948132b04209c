-- Sessions per user split by more than 30 minutes without a row.
WITH r AS (
  SELECT user_id, timestamp, feature_id,
    CASE WHEN LAG(timestamp) OVER w IS NULL OR timestamp - LAG(timestamp) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
  FROM usage_events WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY timestamp)),
s AS (SELECT *, SUM(opens) OVER (PARTITION BY user_id ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS session FROM r)
SELECT user_id, MIN(timestamp) AS session_start, MAX(timestamp) AS session_end, COUNT(*)::BIGINT AS events,
  COUNT(DISTINCT feature_id)::BIGINT AS features
FROM s GROUP BY user_id, session
