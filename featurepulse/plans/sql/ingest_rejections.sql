-- Landed files that ingest refuses, with the message of the first failing check.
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
