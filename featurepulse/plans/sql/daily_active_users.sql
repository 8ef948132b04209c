-- Distinct non-null users per UTC day.
SELECT (timestamp AT TIME ZONE 'UTC')::DATE AS date, COUNT(DISTINCT user_id)::BIGINT AS dau
FROM usage_events GROUP BY ALL
