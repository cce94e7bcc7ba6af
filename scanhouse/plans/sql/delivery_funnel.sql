-- Each stage's time as a minimum over the shipment's facts from the stage before on.
WITH picked AS (
    SELECT *, min(event_time) FILTER (status = 'PICKED_UP') OVER (PARTITION BY shipment_id) AS picked_up_at
    FROM fact_shipment_events
), moving AS (
    SELECT *, min(event_time) FILTER (status = 'IN_TRANSIT' AND event_time >= picked_up_at)
              OVER (PARTITION BY shipment_id) AS in_transit_at
    FROM picked
), nearing AS (
    SELECT *, min(event_time) FILTER (status = 'OUT_FOR_DELIVERY' AND event_time >= in_transit_at)
              OVER (PARTITION BY shipment_id) AS out_at
    FROM moving
)
SELECT picked_up_at::DATE AS pickup_date, count(DISTINCT shipment_id) AS picked_up,
       count(DISTINCT shipment_id) FILTER (in_transit_at IS NOT NULL) AS in_transit,
       count(DISTINCT shipment_id) FILTER (out_at IS NOT NULL) AS out_for_delivery,
       count(DISTINCT shipment_id) FILTER (status = 'DELIVERED' AND event_time >= out_at) AS delivered
FROM nearing
WHERE picked_up_at IS NOT NULL
GROUP BY pickup_date
