-- The stored dates, and the other event dates with their calendar attributes.
SELECT date_key, week_of_year, month, year, is_weekend FROM dim_date
UNION
SELECT event_date, week(event_date)::INT, month(event_date)::INT, year(event_date)::INT, isodow(event_date) >= 6
FROM processed_events
WHERE event_date IS NOT NULL AND event_date NOT IN (SELECT date_key FROM dim_date)
