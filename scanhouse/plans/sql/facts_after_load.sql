-- All facts after the processed batches are loaded, without event ids, since new ones may be any unused numbers.
WITH kept AS $checked_processed_events,
offered AS (FROM kept WHERE batch_date IN $loadable_batches),
cities AS (SELECT hub_code, arg_max(hub_city, batch_date) AS hub_city FROM offered GROUP BY ALL)
SELECT shipment_id, event_time, status, hub_code, coalesce(cities.hub_city, dim_hub.hub_city) AS hub_city, partner_name,
       date_key, weight_kg, destination_pincode, is_delayed
FROM fact_shipment_events
LEFT JOIN dim_hub USING (hub_id) LEFT JOIN dim_partner USING (partner_id) LEFT JOIN cities USING (hub_code)
UNION ALL
SELECT canonical_id, event_time, status, hub_code, cities.hub_city, delivery_partner,
       event_date, stored_weight, destination_pincode, is_delayed
FROM $unstored_events JOIN cities USING (hub_code)
