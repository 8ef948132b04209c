-- Event ids delivered more than once.
SELECT event_id, COUNT(*)::BIGINT AS copies, COUNT(DISTINCT received_at)::BIGINT AS receipts,
  MIN(received_at) AS first_received, MAX(received_at) AS last_received
FROM usage_events GROUP BY event_id HAVING COUNT(*) > 1
