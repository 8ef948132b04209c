-- Users per first-seen week still active N weeks later.
WITH w AS (SELECT DISTINCT user_id, date_trunc('week', (timestamp AT TIME ZONE 'UTC')::DATE)::DATE AS week FROM usage_events WHERE user_id IS NOT NULL),
c AS (SELECT user_id, MIN(week) AS cohort_week FROM w GROUP BY user_id),
a AS (SELECT c.cohort_week, ((w.week - c.cohort_week) // 7)::BIGINT AS week_offset, COUNT(*)::BIGINT AS active_users
      FROM w JOIN c USING (user_id) GROUP BY ALL),
s AS (SELECT cohort_week, COUNT(*)::BIGINT AS cohort_size FROM c GROUP BY cohort_week)
SELECT a.cohort_week, a.week_offset, s.cohort_size, a.active_users FROM a JOIN s USING (cohort_week)
