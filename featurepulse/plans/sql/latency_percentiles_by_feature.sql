-- Exact p50 / p90 / p95 / p99 per feature.
SELECT feature_id, COUNT(*)::BIGINT AS n, quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.9) AS p90,
  quantile_cont(latency_ms, 0.95) AS p95, quantile_cont(latency_ms, 0.99) AS p99
FROM usage_events WHERE feature_id IS NOT NULL AND latency_ms IS NOT NULL AND NOT isnan(latency_ms)
GROUP BY ALL
