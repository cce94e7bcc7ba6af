-- Each event falls in four windows; those with at least a fifth of delays are alerts.
SELECT hub_code, window_start, count(*) AS event_count, count(*) FILTER (status = 'DELAYED') AS delayed_count,
       ((20000 * delayed_count + event_count) // (2 * event_count) * 0.01)::DECIMAL(5, 2) AS delay_pct
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, utc_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
      FROM $tracked_events)
GROUP BY hub_code, window_start
HAVING delayed_count * 5 >= event_count
