-- Totals over each hub's days with events.
SELECT hub_code, hub_city, coalesce(sum(events), 0)::BIGINT AS event_count, count(events) AS active_days,
       avg(events) AS avg_events_per_day, coalesce(max(events), 0) AS peak_day_events
FROM dim_hub LEFT JOIN (FROM $hub_days WHERE date_key IS NOT NULL) USING (hub_id)
GROUP BY ALL
