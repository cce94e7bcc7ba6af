-- One count per status, and the rest.
SELECT hub_id, count(*) FILTER (status = 'PICKED_UP') AS picked_up,
       count(*) FILTER (status = 'IN_TRANSIT') AS in_transit,
       count(*) FILTER (status = 'AT_HUB') AS at_hub, count(*) FILTER (status = 'OUT_FOR_DELIVERY') AS out_for_delivery,
       count(*) FILTER (status = 'DELIVERED') AS delivered, count(*) FILTER (status = 'DELAYED') AS delayed,
       count(*) - picked_up - in_transit - at_hub - out_for_delivery - delivered - delayed AS other
FROM fact_shipment_events
GROUP BY hub_id
