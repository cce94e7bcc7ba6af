-- The cities of hubs that have several in one batch.
SELECT batch_date, hub_code, e.hub_city, count(*) AS row_count,
       e.hub_city IS NOT DISTINCT FROM h.hub_city AS is_stored_city
FROM processed_events e LEFT JOIN dim_hub h USING (hub_code)
WHERE e.hub_city IS NOT NULL
GROUP BY batch_date, hub_code, e.hub_city, h.hub_city
QUALIFY count(*) OVER (PARTITION BY batch_date, hub_code) > 1
