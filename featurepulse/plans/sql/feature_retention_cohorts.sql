-- Per feature: users first seen on it in a week, and how many use it again each later week.
WITH w AS (SELECT DISTINCT feature_id, user_id, date_trunc('week', (timestamp AT TIME ZONE 'UTC')::DATE)::DATE AS week
           FROM usage_events WHERE user_id IS NOT NULL AND feature_id IS NOT NULL),
c AS (SELECT feature_id, user_id, MIN(week) AS cohort_week FROM w GROUP BY ALL),
a AS (SELECT c.feature_id, c.cohort_week, ((w.week - c.cohort_week) // 7)::BIGINT AS week_offset, COUNT(*)::BIGINT AS active_users
      FROM w JOIN c USING (feature_id, user_id) GROUP BY ALL),
s AS (SELECT feature_id, cohort_week, COUNT(*)::BIGINT AS cohort_size FROM c GROUP BY ALL)
SELECT a.feature_id, a.cohort_week, a.week_offset, s.cohort_size, a.active_users FROM a JOIN s USING (feature_id, cohort_week)
