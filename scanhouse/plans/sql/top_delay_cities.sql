-- The share is worked out in whole hundredths, because DuckDB divides decimals in floating point.
SELECT *, ((20000 * delayed_count + total_events) // (2 * total_events) * 0.01)::DECIMAL(5, 2) AS delay_pct
FROM (SELECT hub_city, count(*) FILTER (is_delayed) AS delayed_count, count(*) AS total_events
      FROM dim_hub JOIN fact_shipment_events USING (hub_id)
      GROUP BY ALL)
ORDER BY delay_pct DESC, hub_city
LIMIT 5
