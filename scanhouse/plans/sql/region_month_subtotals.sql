-- Three levels of place by two of time.
SELECT ['city', 'region', NULL, 'all'][grouping(region, hub_city) + 1] AS place_level,
       ['month', 'all'][grouping(month) + 1] AS time_level, region, hub_city, year, month,
       count(*) AS event_count, count(*) FILTER (is_delayed) AS delayed_count,
       count(DISTINCT shipment_id) AS shipment_count
FROM fact_shipment_events JOIN dim_hub USING (hub_id) JOIN dim_date USING (date_key)
GROUP BY ROLLUP (region, hub_city), ROLLUP ((year, month))
HAVING count(*) > 0
