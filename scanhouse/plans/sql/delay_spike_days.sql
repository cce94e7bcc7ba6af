-- Each hub's day against the sums of its 28 calendar days before.
WITH days AS $hub_days, baselines AS (
    SELECT d.hub_id, d.date_key, d.events, d.delays, sum(past.events) AS past_events, sum(past.delays) AS past_delays
    FROM days d JOIN days past ON past.hub_id = d.hub_id AND d.date_key - past.date_key BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT hub_id, date_key, events AS event_count, delays AS delayed_count, past_delays / past_events AS baseline_rate,
       (delays * past_events - events * past_delays)
           / sqrt(events * past_delays * (past_events - past_delays)) AS z_score
FROM baselines
WHERE past_delays > 0 AND past_delays < past_events AND z_score >= 3
