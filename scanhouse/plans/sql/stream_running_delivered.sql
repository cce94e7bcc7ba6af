-- Events and deliveries per hub and day, with the running total of deliveries.
SELECT *, (sum(delivered_today) OVER (PARTITION BY hub_code ORDER BY event_date))::BIGINT AS running_delivered
FROM (SELECT hub_code, utc_time::DATE AS event_date, hub_city, count(*) AS event_count,
             count(*) FILTER (status = 'DELIVERED') AS delivered_today
      FROM $tracked_events LEFT JOIN dim_hub USING (hub_code)
      GROUP BY ALL)
