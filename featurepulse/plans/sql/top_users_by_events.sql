-- The twenty users with the most rows.
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, user_id ASC)::BIGINT AS rank, user_id, COUNT(*)::BIGINT AS events
  FROM usage_events WHERE user_id IS NOT NULL GROUP BY user_id)
WHERE rank <= 20
