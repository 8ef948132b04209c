-- Day-over-day change of each feature's daily p95.
WITH d AS (
  SELECT (timestamp AT TIME ZONE 'UTC')::DATE AS date, feature_id, quantile_cont(latency_ms, 0.95) FILTER (WHERE NOT isnan(latency_ms)) AS p95
  FROM usage_events WHERE feature_id IS NOT NULL GROUP BY ALL),
p AS (SELECT date, feature_id, p95,
        LAG(date) OVER (PARTITION BY feature_id ORDER BY date) AS prev_date,
        LAG(p95) OVER (PARTITION BY feature_id ORDER BY date) AS prev_p95
      FROM d WHERE p95 IS NOT NULL)
SELECT *, CASE WHEN prev_p95 IS NOT NULL AND prev_p95 <> 0 THEN p95 / prev_p95 - 1 END AS change FROM p
