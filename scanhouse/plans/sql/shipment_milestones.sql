-- One aggregate per shipment.
SELECT shipment_id, min(event_time) FILTER (status = 'PICKED_UP') AS picked_up_at,
       min(event_time) FILTER (status = 'DELIVERED') AS delivered_at,
       CASE WHEN delivered_at >= picked_up_at THEN date_diff('microsecond', picked_up_at, delivered_at) / 3.6e9 END
           AS transit_hours,
       count(*) AS event_count, count(*) FILTER (is_delayed) AS delayed_count, count(DISTINCT hub_id) AS hub_count,
       max(event_time) AS last_event_time, last(status ORDER BY event_time, event_id) AS last_status,
       last(hub_id ORDER BY event_time, event_id) AS last_hub_id
FROM fact_shipment_events
GROUP BY shipment_id
