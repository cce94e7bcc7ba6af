-- The processed events, typed and checked.
WITH timed AS (SELECT *, event_time AS utc_time FROM processed_events)
FROM $checked_events
