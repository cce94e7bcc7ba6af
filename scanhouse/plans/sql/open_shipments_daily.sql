-- For each listed day, the shipments whose span starts on it, ends on it, or covers its end.
WITH spans AS (
    SELECT min(event_time)::DATE AS opened_on, (min(event_time) FILTER (status = 'DELIVERED'))::DATE AS closed_on
    FROM fact_shipment_events
    GROUP BY shipment_id
)
SELECT date_key, count(*) FILTER (opened_on = date_key) AS opened, count(*) FILTER (closed_on = date_key) AS closed,
       count(opened_on) FILTER (closed_on IS NULL OR closed_on > date_key) AS open_at_end
FROM dim_date LEFT JOIN spans ON opened_on <= date_key
GROUP BY date_key
