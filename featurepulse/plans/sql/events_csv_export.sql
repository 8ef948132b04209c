-- Every events row, read back unchanged.
SELECT * FROM usage_events
