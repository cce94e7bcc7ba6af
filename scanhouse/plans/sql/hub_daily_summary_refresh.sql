-- Counts per hub and day over the stored facts and the processed events that are new.
WITH offered AS (FROM $checked_processed_events WHERE is_storable), events AS (
    SELECT hub_code, date_key, is_delayed, status, false AS is_added
    FROM fact_shipment_events JOIN dim_hub USING (hub_id)
    UNION ALL
    SELECT hub_code, event_date, is_delayed, status, true FROM $unstored_events
)
SELECT hub_code, date_key, count(*) AS event_count, count(*) FILTER (is_delayed) AS delayed_count,
       count(*) FILTER (status = 'DELIVERED') AS delivered_count, count(*) FILTER (is_added) AS added_count
FROM events
WHERE date_key IS NOT NULL
GROUP BY ALL
