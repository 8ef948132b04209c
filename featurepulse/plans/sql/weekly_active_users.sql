-- Distinct users and rows per Monday-based UTC week.
SELECT date_trunc('week', (timestamp AT TIME ZONE 'UTC')::DATE)::DATE AS week_start, COUNT(DISTINCT user_id)::BIGINT AS users, COUNT(*)::BIGINT AS events
FROM usage_events GROUP BY ALL
