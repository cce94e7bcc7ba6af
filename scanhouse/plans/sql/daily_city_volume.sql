-- Facts with a known hub and day, per city and day.
SELECT hub_city, date_key, count(*) AS event_count
FROM fact_shipment_events JOIN dim_hub USING (hub_id) SEMI JOIN dim_date USING (date_key)
GROUP BY ALL
ORDER BY date_key, hub_city
