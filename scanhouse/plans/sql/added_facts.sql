-- The facts that loading `offered` adds, with hub and partner by name.
SELECT canonical_id AS shipment_id, utc_time AS event_time, status, hub_code, delivery_partner AS partner_name,
       utc_time::DATE AS date_key, stored_weight AS weight_kg, destination_pincode, status = 'DELAYED' AS is_delayed
FROM $unstored_events
