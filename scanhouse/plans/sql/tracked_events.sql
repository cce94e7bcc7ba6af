-- The first valid copy of each raw event that has a whole key.
SELECT canonical_id, utc_time, status, hub_code, delivery_partner, batch_date, ingest_seq
FROM $checked_raw_events
WHERE NOT is_quarantined AND canonical_id IS NOT NULL AND utc_time IS NOT NULL AND status IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY canonical_id, utc_time, status ORDER BY batch_date, ingest_seq) = 1
