-- Facts that match all three dimensions.
SELECT event_id, shipment_id, event_time, status, weight_kg, destination_pincode, is_delayed, date_key,
       hub_code, hub_city, region, partner_name, week_of_year, month, year, is_weekend
FROM fact_shipment_events JOIN dim_hub USING (hub_id) JOIN dim_partner USING (partner_id) JOIN dim_date USING (date_key)
