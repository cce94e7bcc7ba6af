-- Events, delays and deliveries per hub_id and date_key, nulls included.
SELECT hub_id, date_key, count(*) AS events, count(*) FILTER (is_delayed) AS delays,
       count(*) FILTER (status = 'DELIVERED') AS deliveries
FROM fact_shipment_events
GROUP BY ALL
