-- Landed rows ingested, rolled up per day and feature, then summarised.
WITH usage_events AS (
WITH rej AS (
WITH c AS (
  SELECT source_file,
    COUNT(*) FILTER (WHERE (CASE WHEN regexp_full_match(timestamp, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})?)?') THEN try_strptime(
    regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})', 1) || 'T'
    || coalesce(nullif(regexp_extract(timestamp, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2})', 1), ''), '00:00') || ':'
    || coalesce(nullif(regexp_extract(timestamp, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:(\d{2})', 1), ''), '00') || '.'
    || rpad(left(regexp_extract(timestamp, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}\.(\d{1,9})', 1), 6), 6, '0')
    || coalesce(nullif(replace(regexp_extract(timestamp, '(Z|[+-]\d{2}:\d{2})$', 1), 'Z', '+00:00'), ''), '+00:00'),
    '%Y-%m-%dT%H:%M:%S.%f%z') END) IS NULL) AS bad_ts,
    COUNT(*) FILTER (WHERE user_id IS NULL OR length(user_id) = 0) AS bad_user,
    COUNT(*) FILTER (WHERE event IS NULL OR length(event) = 0) AS bad_event,
    COUNT(*) FILTER (WHERE feature_id IS NULL OR length(feature_id) = 0) AS bad_feature
  FROM event_log_rows GROUP BY source_file),
f AS (
  SELECT source_file,
    list_sort(list_filter(['event', 'feature_id', 'timestamp', 'user_id'], lambda x: NOT list_contains(string_split(header, ','), x))) AS missing
  FROM landing_files),
v AS (
  SELECT source_file,
    CASE WHEN len(missing) > 0 THEN 'Missing required columns: [' || array_to_string(list_transform(missing, lambda x: '''' || x || ''''), ', ') || ']'
         WHEN coalesce(bad_ts, 0) > 0 THEN bad_ts::VARCHAR || ' timestamps could not be parsed.'
         WHEN coalesce(bad_user, 0) > 0 THEN 'Column ''user_id'' contains null/empty values.'
         WHEN coalesce(bad_event, 0) > 0 THEN 'Column ''event'' contains null/empty values.'
         WHEN coalesce(bad_feature, 0) > 0 THEN 'Column ''feature_id'' contains null/empty values.'
    END AS reason
  FROM f LEFT JOIN c USING (source_file))
SELECT source_file, reason FROM v WHERE reason IS NOT NULL
)
SELECT CASE WHEN regexp_full_match(timestamp, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})?)?') THEN try_strptime(
    regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})', 1) || 'T'
    || coalesce(nullif(regexp_extract(timestamp, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2})', 1), ''), '00:00') || ':'
    || coalesce(nullif(regexp_extract(timestamp, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:(\d{2})', 1), ''), '00') || '.'
    || rpad(left(regexp_extract(timestamp, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}\.(\d{1,9})', 1), 6), 6, '0')
    || coalesce(nullif(replace(regexp_extract(timestamp, '(Z|[+-]\d{2}:\d{2})$', 1), 'Z', '+00:00'), ''), '+00:00'),
    '%Y-%m-%dT%H:%M:%S.%f%z') END AS timestamp, user_id, event, feature_id,
  CASE WHEN regexp_full_match(trim(latency_ms, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       AND isfinite(TRY_CAST(trim(latency_ms, ' ') AS DOUBLE)) THEN TRY_CAST(trim(latency_ms, ' ') AS DOUBLE) END AS latency_ms,
  app_version
FROM event_log_rows WHERE source_file NOT IN (SELECT source_file FROM rej)
),
metrics AS (
WITH e AS (SELECT *, (timestamp AT TIME ZONE 'UTC')::DATE AS date FROM usage_events),
f AS (
  SELECT date, feature_id, COUNT(*)::BIGINT AS events,
    quantile_cont(latency_ms, 0.5) FILTER (WHERE NOT isnan(latency_ms)) AS p50,
    quantile_cont(latency_ms, 0.95) FILTER (WHERE NOT isnan(latency_ms)) AS p95
  FROM e WHERE feature_id IS NOT NULL GROUP BY ALL),
d AS (SELECT date, COUNT(DISTINCT user_id)::BIGINT AS dau FROM e GROUP BY ALL),
u AS (SELECT DISTINCT date, user_id FROM e WHERE user_id IS NOT NULL),
m AS (
  SELECT x.date, COUNT(DISTINCT u.user_id)::BIGINT AS mau_30d
  FROM (SELECT DISTINCT date FROM u) x JOIN u ON u.date BETWEEN x.date - 29 AND x.date
  GROUP BY x.date)
SELECT f.date, f.feature_id, f.events, f.p50, f.p95, d.dau, m.mau_30d
FROM f JOIN d USING (date) LEFT JOIN m USING (date)
),
per_day AS (SELECT date, MAX(dau) AS dau, MAX(mau_30d) AS mau FROM metrics GROUP BY date)
SELECT
  (SELECT COUNT(DISTINCT date) FROM metrics)::BIGINT AS days,
  (SELECT COALESCE(SUM(events), 0) FROM metrics)::BIGINT AS total_events,
  (SELECT COUNT(DISTINCT feature_id) FROM metrics)::BIGINT AS features,
  (SELECT AVG(dau) FROM per_day)::DOUBLE AS mean_dau,
  (SELECT MAX(dau) FROM per_day)::BIGINT AS max_dau,
  'mau_30d' AS mau_column,
  (SELECT mau FROM per_day ORDER BY date DESC LIMIT 1)::BIGINT AS latest_mau,
  (SELECT AVG(p50) FILTER (WHERE NOT isnan(p50)) FROM metrics) AS mean_p50,
  (SELECT AVG(p95) FILTER (WHERE NOT isnan(p95)) FROM metrics) AS mean_p95
