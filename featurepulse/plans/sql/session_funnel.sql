-- Users whose session reached each step of a flow, by the earliest possible row for every step.
WITH RECURSIVE r AS (
  SELECT user_id, timestamp, feature_id,
    CASE WHEN LAG(timestamp) OVER w IS NULL OR timestamp - LAG(timestamp) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
  FROM usage_events WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY timestamp)),
s AS (
  SELECT user_id, timestamp, feature_id,
    SUM(opens) OVER (PARTITION BY user_id ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS session
  FROM r),
reached AS (
  SELECT f.flow_id, s.user_id, s.session, 1::BIGINT AS step, MIN(s.timestamp) AS at
  FROM feature_flows f JOIN s ON s.feature_id = f.features[1] GROUP BY ALL
  UNION ALL
  SELECT p.flow_id, p.user_id, p.session, p.step + 1, MIN(s.timestamp)
  FROM reached p JOIN feature_flows f ON f.flow_id = p.flow_id
  JOIN s ON s.user_id = p.user_id AND s.session = p.session AND s.timestamp > p.at AND s.feature_id = f.features[p.step + 1]
  GROUP BY ALL),
steps AS (
  SELECT flow_id, name, UNNEST(features) AS feature_id, UNNEST(range(1, len(features) + 1)) AS step FROM feature_flows),
c AS (
  SELECT t.flow_id, t.step, t.name, t.feature_id, COUNT(DISTINCT r.user_id)::BIGINT AS users
  FROM steps t LEFT JOIN reached r USING (flow_id, step) GROUP BY ALL)
SELECT flow_id, step, name, feature_id, users,
  CASE WHEN LAG(users) OVER w > 0 THEN users / LAG(users) OVER w END AS conversion
FROM c WINDOW w AS (PARTITION BY flow_id ORDER BY step)
