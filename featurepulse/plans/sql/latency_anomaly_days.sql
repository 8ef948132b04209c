-- Days whose p95 exceeds the feature's median daily p95 by 3 scaled MADs.
WITH d AS (
  SELECT (timestamp AT TIME ZONE 'UTC')::DATE AS date, feature_id, quantile_cont(latency_ms, 0.95) FILTER (WHERE NOT isnan(latency_ms)) AS p95
  FROM usage_events WHERE feature_id IS NOT NULL GROUP BY ALL),
v AS (SELECT * FROM d WHERE p95 IS NOT NULL),
m AS (SELECT feature_id, quantile_cont(p95, 0.5) AS baseline FROM v GROUP BY feature_id HAVING COUNT(*) >= 7),
a AS (SELECT v.feature_id, quantile_cont(abs(v.p95 - m.baseline), 0.5) AS mad FROM v JOIN m USING (feature_id) GROUP BY v.feature_id)
SELECT v.date, v.feature_id, v.p95, m.baseline, a.mad
FROM v JOIN m USING (feature_id) JOIN a USING (feature_id)
WHERE v.p95 > m.baseline + 3 * 1.4826 * a.mad
