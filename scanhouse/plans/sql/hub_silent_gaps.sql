-- Each scan beside the hub's scan before.
SELECT hub_id, lag(event_time) OVER (PARTITION BY hub_id ORDER BY event_time) AS gap_start, event_time AS gap_end,
       date_diff('microsecond', gap_start, gap_end) / 3.6e9 AS gap_hours
FROM fact_shipment_events
WHERE hub_id IS NOT NULL
QUALIFY gap_hours > 12
