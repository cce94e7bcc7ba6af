-- Each batch's first valid row per key, enriched, with the number of valid rows that share the key.
SELECT ingest_seq, batch_date, shipment_id, utc_time AS event_time, hub_code, hub_city, delivery_partner, status,
       CASE WHEN NOT isnan(weight_kg) THEN weight_kg END AS weight_kg, destination_pincode,
       utc_time::DATE AS event_date, hour(utc_time)::INT AS event_hour,
       status IS NOT DISTINCT FROM 'DELAYED' AS is_delayed,
       count(*) OVER (PARTITION BY batch_date, shipment_id, e.event_time, status) AS copies
FROM $checked_raw_events e
WHERE NOT is_quarantined
QUALIFY is_kept
