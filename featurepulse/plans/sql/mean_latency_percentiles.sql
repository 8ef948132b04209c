-- Plain means of stored p50 / p95 over rows where they are usable.
SELECT AVG(p50) FILTER (WHERE NOT isnan(p50)) AS mean_p50, AVG(p95) FILTER (WHERE NOT isnan(p95)) AS mean_p95
FROM daily_rollups
