-- Exact p50 / p95 per app version and feature.
SELECT app_version, feature_id, COUNT(*)::BIGINT AS n, quantile_cont(latency_ms, 0.5) AS p50,
  quantile_cont(latency_ms, 0.95) AS p95
FROM usage_events WHERE feature_id IS NOT NULL AND latency_ms IS NOT NULL AND NOT isnan(latency_ms)
GROUP BY ALL
