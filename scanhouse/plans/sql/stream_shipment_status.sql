-- Each shipment's latest event and its number of events.
SELECT canonical_id AS shipment_id, status, hub_code, delivery_partner, utc_time AS last_event_time,
       count(*) OVER (PARTITION BY canonical_id) AS event_count
FROM $tracked_events
QUALIFY row_number() OVER (PARTITION BY canonical_id ORDER BY utc_time DESC, batch_date DESC, ingest_seq DESC) = 1
