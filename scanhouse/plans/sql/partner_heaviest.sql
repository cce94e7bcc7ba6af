-- The first three of each partner's facts, unknown weights first and then the heaviest.
SELECT partner_name, shipment_id, weight_kg
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY partner_name ORDER BY weight_kg DESC NULLS FIRST, shipment_id, event_time, status
    ) AS place
    FROM dim_partner JOIN fact_shipment_events USING (partner_id)
)
WHERE place <= 3
ORDER BY partner_name, place
