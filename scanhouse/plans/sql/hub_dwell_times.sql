-- Along a run at one hub, a fact's place in the shipment and its place among that hub's facts differ by a constant.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY event_time, event_id)
              - row_number() OVER (PARTITION BY shipment_id, hub_id ORDER BY event_time, event_id) AS visit
    FROM fact_shipment_events
    WHERE hub_id IS NOT NULL
), visits AS (
    SELECT hub_id, date_diff('microsecond', min(event_time), max(event_time)) / 3.6e9 AS dwell
    FROM numbered
    GROUP BY shipment_id, hub_id, visit
)
SELECT hub_id, count(*) AS visit_count, avg(dwell) AS mean_hours, max(dwell) AS max_hours,
       count(*) FILTER (dwell > 24) AS long_visits
FROM visits
GROUP BY ALL
