-- A fact's burst is named by the latest fact, up to itself, that followed a pause of over a minute.
WITH marked AS (
    SELECT *, CASE WHEN coalesce(event_time > lag(event_time) OVER repeats + INTERVAL 60 SECOND, true)
                   THEN event_time END AS opener
    FROM fact_shipment_events
    WINDOW repeats AS (PARTITION BY shipment_id, status, hub_id ORDER BY event_time)
)
SELECT shipment_id, status, hub_id, first_time, max(event_time) AS last_time, count(*) AS scan_count
FROM (SELECT *, max(opener) OVER (PARTITION BY shipment_id, status, hub_id ORDER BY event_time) AS first_time
      FROM marked)
GROUP BY ALL
HAVING scan_count > 1
