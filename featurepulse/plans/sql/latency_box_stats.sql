-- Quartiles and whiskers of usable latency per feature.
WITH v AS (SELECT feature_id, latency_ms AS x FROM usage_events
           WHERE feature_id IS NOT NULL AND latency_ms IS NOT NULL AND NOT isnan(latency_ms)),
q AS (SELECT feature_id, COUNT(*)::BIGINT AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3 FROM v GROUP BY feature_id)
SELECT q.feature_id, q.n, q.q1, q.median, q.q3,
  LEAST(q.q1, MIN(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1))) AS whisker_low,
  GREATEST(q.q3, MAX(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1))) AS whisker_high
FROM q JOIN v USING (feature_id)
GROUP BY q.feature_id, q.n, q.q1, q.median, q.q3
