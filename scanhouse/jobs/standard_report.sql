-- The eight standard questions, in Spark SQL. Facts are reduced before any join or window, so that
-- no step puts all the events of one hub or partner into a single task.

-- name: daily_city_volume
SELECT hub_city, date_key, sum(events) AS event_count
FROM (SELECT hub_id, date_key, count(*) AS events FROM fact_shipment_events GROUP BY ALL)
JOIN dim_hub USING (hub_id)
LEFT SEMI JOIN dim_date USING (date_key)
GROUP BY ALL
ORDER BY date_key, hub_city;

-- name: top_delay_cities
WITH per_hub AS (
    SELECT hub_id, count_if(is_delayed) AS delays, count(*) AS events FROM fact_shipment_events GROUP BY ALL
), per_city AS (
    SELECT hub_city, sum(delays) AS delayed_count, sum(events) AS total_events
    FROM per_hub JOIN dim_hub USING (hub_id)
    GROUP BY ALL
)
SELECT *, (delayed_count::DECIMAL(18, 0) * 100 / total_events)::DECIMAL(5, 2) AS delay_pct
FROM per_city
ORDER BY delay_pct DESC, hub_city
LIMIT 5;

-- lookup: weight_ranks
-- A weight's rank is one more than the events with weights ahead of it, so only distinct weights are sorted.
-- The ranks are broadcast if they prove few. Otherwise Spark splits the skewed partitions of the join below.
WITH weights AS (
    SELECT hub_id AS hub, weight_kg AS weight, count(*) AS events FROM fact_shipment_events GROUP BY ALL
)
SELECT hub, weight, 1 - events + sum(events) OVER heaviest_first AS weight_rank
FROM weights
WINDOW heaviest_first AS (PARTITION BY hub ORDER BY weight DESC NULLS FIRST);

-- name: hub_weight_rank
SELECT shipment_id, hub_id, weight_kg, weight_rank
FROM fact_shipment_events JOIN weight_ranks ON hub_id <=> hub AND weight_kg <=> weight;

-- name: running_delivered
SELECT *, sum(delivered_today) OVER hub_days AS running_delivered
FROM (SELECT hub_id, date_key, count_if(status = 'DELIVERED') AS delivered_today FROM fact_shipment_events GROUP BY ALL)
WINDOW hub_days AS (PARTITION BY hub_id ORDER BY date_key NULLS LAST)
ORDER BY hub_id NULLS LAST, date_key NULLS LAST;

-- name: delay_rate_change
SELECT *, (delay_pct - lag(delay_pct) OVER hub_days)::DECIMAL(5, 2) AS delay_pct_change
FROM (
    SELECT hub_id, date_key, (count_if(is_delayed)::DECIMAL(18, 0) * 100 / count(*))::DECIMAL(5, 2) AS delay_pct
    FROM fact_shipment_events
    GROUP BY ALL
)
WINDOW hub_days AS (PARTITION BY hub_id ORDER BY date_key NULLS LAST)
ORDER BY hub_id NULLS LAST, date_key NULLS LAST;

-- name: partner_heaviest
-- Spark applies the limit on `place` in every task before the shuffle.
SELECT partner_name, shipment_id, weight_kg
FROM (
    SELECT *, row_number() OVER heaviest_first AS place
    FROM fact_shipment_events
    WINDOW heaviest_first AS (
        PARTITION BY partner_id ORDER BY weight_kg DESC NULLS FIRST, shipment_id, event_time, status
    )
)
JOIN dim_partner USING (partner_id)
WHERE place <= 3
ORDER BY partner_name, place;

-- name: duplicate_events
-- Empty as long as every fact came through the load job.
SELECT shipment_id, event_time, status, count(*) AS copies FROM fact_shipment_events GROUP BY ALL HAVING copies > 1;

-- name: hourly_volume
SELECT hour(event_time) AS hour_of_day, count(*) AS event_count FROM fact_shipment_events GROUP BY ALL ORDER BY ALL;
