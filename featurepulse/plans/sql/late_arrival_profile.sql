-- Rows per UTC event day and whole days of delivery delay.
SELECT (timestamp AT TIME ZONE 'UTC')::DATE AS date,
  floor((epoch_us(received_at) - epoch_us(timestamp)) / 86400000000.0)::BIGINT AS delay_days,
  COUNT(*)::BIGINT AS events
FROM usage_events GROUP BY ALL
