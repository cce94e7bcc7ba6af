-- The plain rank that the Spark query avoids, since it would sort a whole hub in one task.
SELECT shipment_id, hub_id, weight_kg, rank() OVER heaviest_first AS weight_rank
FROM fact_shipment_events
WINDOW heaviest_first AS (PARTITION BY hub_id ORDER BY weight_kg DESC NULLS FIRST)
