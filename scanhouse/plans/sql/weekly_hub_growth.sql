-- Each hub's weeks beside the calendar week before.
WITH weeks AS (
    SELECT hub_id, date_trunc('week', date_key)::DATE AS week_start, count(*) AS event_count,
           count(*) FILTER (is_weekend) AS weekend_count
    FROM fact_shipment_events JOIN dim_date USING (date_key)
    WHERE hub_id IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, coalesce(earlier.event_count, 0) AS previous_count,
       (w.event_count - earlier.event_count) / earlier.event_count AS growth
FROM weeks w LEFT JOIN weeks earlier ON earlier.hub_id = w.hub_id AND earlier.week_start = w.week_start - 7
