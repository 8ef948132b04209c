-- Exact interpolated p50 / p95 per UTC day and feature over non-NaN latencies.
SELECT (timestamp AT TIME ZONE 'UTC')::DATE AS date, feature_id,
  quantile_cont(latency_ms, 0.5) FILTER (WHERE NOT isnan(latency_ms)) AS p50,
  quantile_cont(latency_ms, 0.95) FILTER (WHERE NOT isnan(latency_ms)) AS p95
FROM usage_events WHERE feature_id IS NOT NULL
GROUP BY ALL
