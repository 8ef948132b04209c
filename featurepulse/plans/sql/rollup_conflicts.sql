-- Keys stored more than once, with the number of distinct versions.
WITH v AS (SELECT date, feature_id, events, p50, p95, dau, mau_30d, COUNT(*) AS n FROM daily_rollups GROUP BY ALL)
SELECT date, feature_id, SUM(n)::BIGINT AS copies, COUNT(*)::BIGINT AS versions
FROM v GROUP BY date, feature_id HAVING SUM(n) > 1
