-- Distinct users and rows per UTC calendar month.
SELECT date_trunc('month', (timestamp AT TIME ZONE 'UTC')::DATE)::DATE AS month_start, COUNT(DISTINCT user_id)::BIGINT AS users, COUNT(*)::BIGINT AS events
FROM usage_events GROUP BY ALL
