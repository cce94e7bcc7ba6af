-- The facts that the valid and storable lines add.
WITH sent AS (SELECT *, line_seq AS ingest_seq FROM $decoded_lines), timed AS $timed_events,
offered AS (FROM $checked_events WHERE is_storable AND NOT is_quarantined)
FROM $added_facts
