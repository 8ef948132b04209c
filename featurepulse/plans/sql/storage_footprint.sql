-- Visible bytes of the CSV and Parquet event datasets and their ratio.
WITH s AS (
  SELECT
    COALESCE(SUM(length) FILTER (WHERE starts_with(path, '/lake/landing/events_csv/')
      AND NOT regexp_matches(substr(path, length('/lake/landing/events_csv/') + 1), '(^|/)[_.]')), 0)::BIGINT AS csv_bytes,
    COALESCE(SUM(length) FILTER (WHERE starts_with(path, '/lake/warehouse/events/')
      AND NOT regexp_matches(substr(path, length('/lake/warehouse/events/') + 1), '(^|/)[_.]')), 0)::BIGINT AS parquet_bytes
  FROM dataset_files)
SELECT csv_bytes, parquet_bytes,
  CASE WHEN csv_bytes >= 1024^4 THEN printf('%.1f TB', csv_bytes / 1024^4) WHEN csv_bytes >= 1024^3 THEN printf('%.1f GB', csv_bytes / 1024^3)
       WHEN csv_bytes >= 1024^2 THEN printf('%.1f MB', csv_bytes / 1024^2) WHEN csv_bytes >= 1024 THEN printf('%.1f KB', csv_bytes / 1024)
       ELSE printf('%.1f B', csv_bytes::DOUBLE) END AS csv_size,
  CASE WHEN parquet_bytes >= 1024^4 THEN printf('%.1f TB', parquet_bytes / 1024^4) WHEN parquet_bytes >= 1024^3 THEN printf('%.1f GB', parquet_bytes / 1024^3)
       WHEN parquet_bytes >= 1024^2 THEN printf('%.1f MB', parquet_bytes / 1024^2) WHEN parquet_bytes >= 1024 THEN printf('%.1f KB', parquet_bytes / 1024)
       ELSE printf('%.1f B', parquet_bytes::DOUBLE) END AS parquet_size,
  CASE WHEN csv_bytes = 0 THEN 'Infinity'::DOUBLE ELSE parquet_bytes / csv_bytes END AS ratio
FROM s
