-- All hubs after the processed batches are merged on 2026-02-16, without their ids.
WITH accepted AS (
    SELECT batch_date
    FROM processed_events
    GROUP BY batch_date
    HAVING bool_and(coalesce(length(hub_city) <= 100 AND length(hub_code) <= 20, false))
       AND count(DISTINCT hub_code) = count(DISTINCT (hub_code, hub_city))
), cities AS (
    SELECT hub_code, arg_max(hub_city, batch_date) AS sent_city
    FROM processed_events SEMI JOIN accepted USING (batch_date)
    GROUP BY ALL
)
SELECT hub_code, coalesce(sent_city, hub_city) AS hub_city, region,
       CASE WHEN hub_id IS NULL THEN DATE '2026-02-16' ELSE valid_from END AS valid_from, valid_to,
       hub_id IS NULL OR is_current AS is_current
FROM dim_hub FULL JOIN cities USING (hub_code)
