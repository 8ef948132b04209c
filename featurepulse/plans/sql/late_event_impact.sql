-- Per UTC day and feature: figures from rows received before UTC midnight one
-- day after the day ended (published) against figures from all rows (final).
WITH rows AS (
  SELECT (timestamp AT TIME ZONE 'UTC')::DATE AS date, feature_id,
    CASE WHEN NOT isnan(latency_ms) THEN latency_ms END AS value,
    coalesce((received_at AT TIME ZONE 'UTC') < ((timestamp AT TIME ZONE 'UTC')::DATE + 2)::TIMESTAMP, false) AS published
  FROM usage_events WHERE feature_id IS NOT NULL
), final AS (
  SELECT date, feature_id, COUNT(*) AS events, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.95) AS p95
  FROM rows GROUP BY date, feature_id
), early AS (
  SELECT date, feature_id, COUNT(*) AS events, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.95) AS p95
  FROM rows WHERE published GROUP BY date, feature_id
)
SELECT f.date, f.feature_id,
  coalesce(e.events, 0)::BIGINT AS published_events,
  f.events::BIGINT AS final_events,
  (f.events - coalesce(e.events, 0))::BIGINT AS late_events,
  e.p50 AS published_p50, f.p50 AS final_p50, e.p95 AS published_p95, f.p95 AS final_p95
FROM final f LEFT JOIN early e ON f.date IS NOT DISTINCT FROM e.date AND f.feature_id = e.feature_id
