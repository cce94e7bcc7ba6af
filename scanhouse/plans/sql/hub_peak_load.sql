-- The load of the span that starts at every single event, and the best per hub.
SELECT hub_id, event_time AS peak_start, peak_events
FROM (
    SELECT hub_id, event_time, count(*) OVER (
        PARTITION BY hub_id ORDER BY epoch_us(event_time) RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING
    ) AS peak_events
    FROM fact_shipment_events
    WHERE hub_id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY hub_id ORDER BY peak_events DESC, event_time) = 1
