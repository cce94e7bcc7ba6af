-- Each hub's daily rate in whole hundredths, and its difference from the hub's row before.
SELECT hub_id, date_key, (hundredths * 0.01)::DECIMAL(5, 2) AS delay_pct,
       ((hundredths - lag(hundredths) OVER in_time) * 0.01)::DECIMAL(5, 2) AS delay_pct_change
FROM (SELECT *, (20000 * delays + events) // (2 * events) AS hundredths FROM $hub_days)
WINDOW in_time AS (PARTITION BY hub_id ORDER BY date_key NULLS LAST)
ORDER BY ALL
