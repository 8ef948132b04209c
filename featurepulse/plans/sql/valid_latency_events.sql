-- Rows with a feature and a latency that is neither null nor NaN.
SELECT * FROM usage_events WHERE feature_id IS NOT NULL AND latency_ms IS NOT NULL AND NOT isnan(latency_ms)
