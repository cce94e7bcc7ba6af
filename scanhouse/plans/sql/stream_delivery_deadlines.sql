-- Each first pickup with the first delivery from then on, judged against 72 hours.
WITH events AS (
    SELECT *, min(utc_time) FILTER (status = 'PICKED_UP') OVER (PARTITION BY canonical_id) AS picked_up_at
    FROM $tracked_events
), matched AS (
    SELECT canonical_id AS shipment_id, picked_up_at,
           min(utc_time) FILTER (status = 'DELIVERED' AND utc_time >= picked_up_at) AS delivered_at
    FROM events
    WHERE picked_up_at IS NOT NULL
    GROUP BY canonical_id, picked_up_at
)
SELECT *, CASE WHEN delivered_at <= picked_up_at + INTERVAL 72 HOUR THEN 'on_time'
               WHEN delivered_at IS NOT NULL THEN 'late'
               WHEN (SELECT max(utc_time) FROM events) > picked_up_at + INTERVAL 72 HOUR THEN 'overdue'
               ELSE 'pending' END AS outcome
FROM matched
