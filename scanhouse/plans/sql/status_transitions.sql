-- Each fact beside the shipment's next one.
SELECT status AS from_status, to_status, count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY status) AS share,
       avg(date_diff('microsecond', event_time, next_time)) / 3.6e9 AS mean_hours
FROM (
    SELECT *, lead(status) OVER journey AS to_status, lead(event_time) OVER journey AS next_time
    FROM fact_shipment_events
    WINDOW journey AS (PARTITION BY shipment_id ORDER BY event_time, event_id)
)
WHERE next_time IS NOT NULL
GROUP BY status, to_status
