-- Facts beside their shipment's first pickup and delivery.
WITH scans AS (FROM fact_shipment_events JOIN $shipment_milestones USING (shipment_id))
SELECT event_id, 'before_pickup' AS fault, shipment_id, status, event_time, picked_up_at AS reference_time
FROM scans WHERE event_time < picked_up_at
UNION ALL
SELECT event_id, 'after_delivery', shipment_id, status, event_time, delivered_at
FROM scans WHERE event_time > delivered_at AND status <> 'DELIVERED'
