-- UTC calendar day of every event.
SELECT event_id, timestamp, (timestamp AT TIME ZONE 'UTC')::DATE AS date FROM usage_events
