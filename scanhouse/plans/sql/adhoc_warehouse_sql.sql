-- The default question: each partner's volume and rank per region, on weekdays and on weekends.
SELECT region, partner_name, is_weekend, count(*) AS event_count, count(*) FILTER (is_delayed) AS delayed_count,
       (rank() OVER (PARTITION BY region, is_weekend ORDER BY count(*) DESC))::INT AS volume_rank
FROM $star_wide_events
GROUP BY region, partner_name, is_weekend
