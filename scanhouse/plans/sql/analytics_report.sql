-- The number of rows in each standard answer.
SELECT 'daily_city_volume' AS report, count(*) AS row_count FROM $daily_city_volume
UNION ALL SELECT 'top_delay_cities', count(*) FROM $top_delay_cities
UNION ALL SELECT 'hub_weight_rank', count(*) FROM $hub_weight_rank
UNION ALL SELECT 'running_delivered', count(*) FROM $running_delivered
UNION ALL SELECT 'delay_rate_change', count(*) FROM $delay_rate_change
UNION ALL SELECT 'partner_heaviest', count(*) FROM $partner_heaviest
UNION ALL SELECT 'duplicate_events', count(*) FILTER (copies > 1)
          FROM (SELECT count(*) AS copies FROM fact_shipment_events GROUP BY shipment_id, event_time, status)
UNION ALL SELECT 'hourly_volume', count(*) FROM $hourly_volume
