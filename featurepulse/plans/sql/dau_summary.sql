-- Mean and maximum of the per-date largest dau.
SELECT AVG(dau)::DOUBLE AS mean_dau, MAX(dau)::BIGINT AS max_dau
FROM (SELECT date, MAX(dau) AS dau FROM daily_rollups GROUP BY date)
