-- The raw events that fail a rule, with the names of all the rules that they fail.
SELECT ingest_seq, batch_date, shipment_id, event_time, hub_code, hub_city, delivery_partner, status,
       CASE WHEN NOT isnan(weight_kg) THEN weight_kg END AS weight_kg, destination_pincode,
       concat_ws(',', CASE WHEN shipment_id IS NULL THEN 'missing_shipment_id' END,
                      CASE WHEN weight_kg <= 0 THEN 'invalid_weight' END,
                      CASE WHEN hub_code IS NULL THEN 'missing_hub_code' END) AS quarantine_reason
FROM raw_events
WHERE quarantine_reason <> ''
