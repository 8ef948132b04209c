-- Headline summary over the archived rollup table as stored.
WITH metrics AS (SELECT * FROM daily_rollups),
per_day AS (SELECT date, MAX(dau) AS dau, MAX(mau_30d) AS mau FROM metrics GROUP BY date)
SELECT
  (SELECT COUNT(DISTINCT date) FROM metrics)::BIGINT AS days,
  (SELECT COALESCE(SUM(events), 0) FROM metrics)::BIGINT AS total_events,
  (SELECT COUNT(DISTINCT feature_id) FROM metrics)::BIGINT AS features,
  (SELECT AVG(dau) FROM per_day)::DOUBLE AS mean_dau,
  (SELECT MAX(dau) FROM per_day)::BIGINT AS max_dau,
  'mau_30d' AS mau_column,
  (SELECT mau FROM per_day ORDER BY date DESC LIMIT 1)::BIGINT AS latest_mau,
  (SELECT AVG(p50) FILTER (WHERE NOT isnan(p50)) FROM metrics) AS mean_p50,
  (SELECT AVG(p95) FILTER (WHERE NOT isnan(p95)) FROM metrics) AS mean_p95
