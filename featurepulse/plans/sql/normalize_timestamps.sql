-- Landed timestamp text parsed to a UTC instant, one row per landed line.
SELECT DISTINCT source_file, line_no, CASE WHEN regexp_full_match(timestamp, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})?)?') THEN try_strptime(
    regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})', 1) || 'T'
    || coalesce(nullif(regexp_extract(timestamp, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2})', 1), ''), '00:00') || ':'
    || coalesce(nullif(regexp_extract(timestamp, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:(\d{2})', 1), ''), '00') || '.'
    || rpad(left(regexp_extract(timestamp, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}\.(\d{1,9})', 1), 6), 6, '0')
    || coalesce(nullif(replace(regexp_extract(timestamp, '(Z|[+-]\d{2}:\d{2})$', 1), 'Z', '+00:00'), ''), '+00:00'),
    '%Y-%m-%dT%H:%M:%S.%f%z') END AS timestamp
FROM event_log_rows
