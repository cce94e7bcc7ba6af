-- Rows per partner and lag, with the share that has at most that lag.
WITH lags AS (
    SELECT delivery_partner, (batch_date - event_date)::INT AS lag_days, count(*) AS event_count
    FROM processed_events
    WHERE event_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, (((20000 * sum(event_count) OVER so_far + sum(event_count) OVER partner)
            // (2 * sum(event_count) OVER partner))::BIGINT * 0.01)::DECIMAL(5, 2) AS cumulative_pct
FROM lags
WINDOW partner AS (PARTITION BY delivery_partner), so_far AS (PARTITION BY delivery_partner ORDER BY lag_days)
