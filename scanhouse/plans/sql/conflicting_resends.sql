-- Processed events beside the fact with their key, where any of four fields differs.
SELECT ingest_seq, batch_date, event_id, concat_ws(',',
           CASE WHEN e.hub_code IS DISTINCT FROM h.hub_code THEN 'hub_code' END,
           CASE WHEN delivery_partner IS DISTINCT FROM partner_name THEN 'delivery_partner' END,
           CASE WHEN is_too_heavy OR stored_weight IS DISTINCT FROM f.weight_kg THEN 'weight_kg' END,
           CASE WHEN e.destination_pincode IS DISTINCT FROM f.destination_pincode THEN 'destination_pincode' END
       ) AS changed_fields
FROM $checked_processed_events e
JOIN fact_shipment_events f ON f.shipment_id = e.canonical_id AND f.event_time = e.utc_time AND f.status = e.status
LEFT JOIN dim_hub h USING (hub_id) LEFT JOIN dim_partner USING (partner_id)
WHERE changed_fields <> ''
