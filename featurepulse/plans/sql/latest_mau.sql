-- Largest mau_30d on the latest stored date.
SELECT 'mau_30d' AS mau_column,
  (SELECT MAX(mau_30d) FROM daily_rollups WHERE date = (SELECT MAX(date) FROM daily_rollups))::BIGINT AS latest_mau
