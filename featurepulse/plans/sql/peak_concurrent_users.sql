-- Most users online at one instant of each UTC day; sessions end after 30 minutes without a row.
WITH r AS (
  SELECT user_id, epoch_us(timestamp) AS us, epoch_us(timestamp) - LAG(epoch_us(timestamp)) OVER w AS gap
  FROM usage_events WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY timestamp)),
s AS (
  SELECT user_id, us, COUNT(*) FILTER (gap IS NULL OR gap > 1800000000) OVER (PARTITION BY user_id ORDER BY us) AS session FROM r),
o AS (SELECT MIN(us) AS a, MAX(us) AS b FROM s GROUP BY user_id, session),
d AS (
  SELECT a, b, UNNEST(range(floor(a / 86400000000.0)::BIGINT, floor(b / 86400000000.0)::BIGINT + 1)) AS day FROM o),
e AS (
  SELECT day, GREATEST(a, day * 86400000000) AS us, 1 AS change FROM d
  UNION ALL
  SELECT day, LEAST(b + 1, (day + 1) * 86400000000), -1 FROM d),
n AS (SELECT day, us, SUM(SUM(change)) OVER (PARTITION BY day ORDER BY us) AS users FROM e GROUP BY day, us)
SELECT DATE '1970-01-01' + day::INTEGER AS date, MAX(users)::BIGINT AS peak_users,
  make_timestamptz(MIN_BY(us, (-users, us))) AS peak_at
FROM n GROUP BY day
