-- Visible files and bytes per dataset root and date partition.
WITH r AS (SELECT * FROM (VALUES ('/lake/landing/events_csv/'), ('/lake/warehouse/events/'), ('/lake/warehouse/daily_metrics/')) t(dataset)),
f AS (
  SELECT r.dataset, TRY_CAST(NULLIF(regexp_extract(d.path, '/date=(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE) AS partition_date, d.length
  FROM dataset_files d JOIN r ON starts_with(d.path, r.dataset)
  WHERE NOT regexp_matches(substr(d.path, length(r.dataset) + 1), '(^|/)[_.]'))
SELECT dataset, partition_date, COUNT(*)::BIGINT AS files, SUM(length)::BIGINT AS bytes FROM f GROUP BY ALL
