-- Each hub's deliveries per day and up to that day.
SELECT hub_id, date_key, deliveries AS delivered_today, (sum(deliveries) OVER so_far)::BIGINT AS running_delivered
FROM $hub_days
WINDOW so_far AS (PARTITION BY hub_id ORDER BY date_key NULLS LAST)
ORDER BY ALL
