-- Daily metrics of the whole table restricted to April 2026.
SELECT * FROM (
WITH e AS (SELECT *, (timestamp AT TIME ZONE 'UTC')::DATE AS date FROM usage_events),
f AS (
  SELECT date, feature_id, COUNT(*)::BIGINT AS events,
    quantile_cont(latency_ms, 0.5) FILTER (WHERE NOT isnan(latency_ms)) AS p50,
    quantile_cont(latency_ms, 0.95) FILTER (WHERE NOT isnan(latency_ms)) AS p95
  FROM e WHERE feature_id IS NOT NULL GROUP BY ALL),
d AS (SELECT date, COUNT(DISTINCT user_id)::BIGINT AS dau FROM e GROUP BY ALL),
u AS (SELECT DISTINCT date, user_id FROM e WHERE user_id IS NOT NULL),
m AS (
  SELECT x.date, COUNT(DISTINCT u.user_id)::BIGINT AS mau_30d
  FROM (SELECT DISTINCT date FROM u) x JOIN u ON u.date BETWEEN x.date - 29 AND x.date
  GROUP BY x.date)
SELECT f.date, f.feature_id, f.events, f.p50, f.p95, d.dau, m.mau_30d
FROM f JOIN d USING (date) LEFT JOIN m USING (date)
) WHERE date BETWEEN DATE '2026-04-01' AND DATE '2026-04-30'
