-- Every fact, and whether its shipment's last event lies more than 60 days before the newest of all.
SELECT *, max(event_time) OVER (PARTITION BY shipment_id) < max(event_time) OVER () - INTERVAL 60 DAY AS is_archived
FROM fact_shipment_events
