-- Events with the times of wrong device clocks replaced by the first receipt.
WITH f AS (
  SELECT *, MIN(received_at) OVER (PARTITION BY event_id, timestamp) AS first_received FROM usage_events),
c AS (
  SELECT *, COALESCE(epoch_us(first_received) - epoch_us(timestamp) NOT BETWEEN 0 AND 30 * 86400000000, FALSE) AS wrong FROM f)
SELECT event_id, CASE WHEN wrong THEN first_received ELSE timestamp END AS timestamp, user_id, event, feature_id,
  latency_ms, app_version, platform, received_at, context, wrong AS repaired
FROM c
