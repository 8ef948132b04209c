-- Daily metrics of all events, compared with those of the events received before the last run.
WITH e AS (
  SELECT *, (timestamp AT TIME ZONE 'UTC')::DATE AS date,
    UNNEST(CASE WHEN received_at < TIMESTAMPTZ '2026-05-25T00:00:00Z' THEN ['before', 'after'] ELSE ['after'] END) AS state
  FROM usage_events),
f AS (
  SELECT state, date, feature_id, COUNT(*)::BIGINT AS events,
    quantile_cont(latency_ms, 0.5) FILTER (WHERE NOT isnan(latency_ms)) AS p50,
    quantile_cont(latency_ms, 0.95) FILTER (WHERE NOT isnan(latency_ms)) AS p95
  FROM e WHERE feature_id IS NOT NULL GROUP BY ALL),
d AS (SELECT state, date, COUNT(DISTINCT user_id)::BIGINT AS dau FROM e GROUP BY ALL),
u AS (SELECT DISTINCT state, date, user_id FROM e WHERE user_id IS NOT NULL),
m AS (
  SELECT x.state, x.date, COUNT(DISTINCT u.user_id)::BIGINT AS mau_30d
  FROM (SELECT DISTINCT state, date FROM u) x
  JOIN u ON u.state = x.state AND u.date BETWEEN x.date - 29 AND x.date
  GROUP BY ALL),
s AS (
  SELECT f.*, d.dau, m.mau_30d
  FROM f JOIN d USING (state, date) LEFT JOIN m USING (state, date))
SELECT a.date, a.feature_id, a.events, a.p50, a.p95, a.dau, a.mau_30d,
  CASE WHEN b.date IS NULL THEN 'new'
    WHEN (a.events, a.dau) = (b.events, b.dau) AND a.p50 IS NOT DISTINCT FROM b.p50
      AND a.p95 IS NOT DISTINCT FROM b.p95 AND a.mau_30d IS NOT DISTINCT FROM b.mau_30d THEN 'same'
    ELSE 'changed' END AS change
FROM (FROM s WHERE state = 'after') a
LEFT JOIN (FROM s WHERE state = 'before') b ON a.date = b.date AND a.feature_id = b.feature_id
