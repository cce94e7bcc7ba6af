-- Facts per hour of the day.
SELECT hour(event_time)::INT AS hour_of_day, count(*) AS event_count FROM fact_shipment_events GROUP BY ALL ORDER BY ALL
