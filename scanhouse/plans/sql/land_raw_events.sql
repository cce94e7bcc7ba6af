-- Landing changes nothing but NaN weights.
SELECT batch_date, shipment_id, event_time, hub_code, hub_city, delivery_partner, status,
       CASE WHEN NOT isnan(weight_kg) THEN weight_kg END AS weight_kg, destination_pincode
FROM raw_events
