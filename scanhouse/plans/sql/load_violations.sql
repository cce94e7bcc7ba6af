-- One column per field with its problem, turned into rows.
FROM (
    SELECT ingest_seq, batch_date,
           CASE WHEN canonical_id IS NULL THEN 'not_uuid' END AS shipment_id,
           CASE WHEN utc_time IS NULL THEN 'missing' END AS event_time,
           CASE WHEN length(hub_code) > 20 THEN 'too_long' END AS hub_code,
           CASE WHEN hub_city IS NULL THEN 'missing' WHEN length(hub_city) > 100 THEN 'too_long' END AS hub_city,
           CASE WHEN delivery_partner IS NULL THEN 'missing'
                WHEN length(delivery_partner) > 100 THEN 'too_long' END AS delivery_partner,
           CASE WHEN status IS NULL THEN 'missing' WHEN length(status) > 30 THEN 'too_long' END AS status,
           CASE WHEN is_too_heavy THEN 'out_of_range' END AS weight_kg,
           CASE WHEN length(destination_pincode) > 10 THEN 'too_long' END AS destination_pincode
    FROM $checked_processed_events
) UNPIVOT (problem FOR column_name IN (COLUMNS(* EXCLUDE (ingest_seq, batch_date))))
