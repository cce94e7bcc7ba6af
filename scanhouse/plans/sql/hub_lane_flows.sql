-- Each fact with a hub beside the shipment's next one, where that is at another hub.
SELECT hub_id AS from_hub_id, to_hub_id, count(*) AS move_count,
       coalesce(sum(weight_kg), 0)::DECIMAL(18, 2) AS total_kg,
       avg(date_diff('microsecond', event_time, arrival)) / 3.6e9 AS mean_hours
FROM (
    SELECT *, lead(hub_id) OVER journey AS to_hub_id, lead(event_time) OVER journey AS arrival
    FROM fact_shipment_events
    WHERE hub_id IS NOT NULL
    WINDOW journey AS (PARTITION BY shipment_id ORDER BY event_time, event_id)
)
WHERE hub_id <> to_hub_id
GROUP BY ALL
