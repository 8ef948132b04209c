-- Latency text as a finite double, null for anything that is not a plain decimal number.
SELECT DISTINCT source_file, line_no,
  CASE WHEN regexp_full_match(trim(latency_ms, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       AND isfinite(TRY_CAST(trim(latency_ms, ' ') AS DOUBLE)) THEN TRY_CAST(trim(latency_ms, ' ') AS DOUBLE) END AS latency_ms
FROM event_log_rows
