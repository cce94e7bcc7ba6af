-- The raw events, typed and checked. `is_kept` marks each batch's first valid row per key as sent.
WITH sent AS (FROM raw_events), timed AS $timed_events
SELECT *, NOT is_quarantined AND row_number() OVER (
           PARTITION BY is_quarantined, batch_date, shipment_id, event_time, status ORDER BY ingest_seq) = 1 AS is_kept
FROM $checked_events
