-- Pincodes with at least one in 200 deliveries.
SELECT destination_pincode, count(*) AS estimated_deliveries, (sum(count(*)) OVER ())::BIGINT AS total_deliveries
FROM fact_shipment_events
WHERE status = 'DELIVERED' AND destination_pincode IS NOT NULL
GROUP BY destination_pincode
QUALIFY estimated_deliveries * 200 >= total_deliveries
