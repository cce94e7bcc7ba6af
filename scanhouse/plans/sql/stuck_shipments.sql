-- The last fact of each undelivered shipment, if it is over 72 hours older than the newest fact.
SELECT shipment_id, event_time AS last_event_time, status AS last_status, hub_code, partner_name,
       date_diff('microsecond', event_time, max(event_time) OVER ()) / 3.6e9 AS idle_hours
FROM fact_shipment_events LEFT JOIN dim_hub USING (hub_id) LEFT JOIN dim_partner USING (partner_id)
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY event_time DESC, event_id DESC) = 1
    AND NOT bool_or(status = 'DELIVERED') OVER (PARTITION BY shipment_id) AND idle_hours > 72
