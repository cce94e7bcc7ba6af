-- Each fact counted under the latest change of its hub, or under the dimension's region before any.
SELECT CASE WHEN a.effective_date IS NULL THEN f.region ELSE a.region END AS region, date_key,
       count(*) AS event_count, count(*) FILTER (is_delayed) AS delayed_count
FROM (FROM fact_shipment_events JOIN dim_hub USING (hub_id) WHERE date_key IS NOT NULL) f
ASOF LEFT JOIN $region_assignments a ON f.hub_id = a.hub_id AND f.date_key >= a.effective_date
GROUP BY ALL
