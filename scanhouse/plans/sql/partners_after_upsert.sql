-- All partners after the processed batches are merged, without their ids.
WITH accepted AS (
    SELECT batch_date FROM processed_events GROUP BY ALL
    HAVING bool_and(coalesce(length(delivery_partner) <= 100, false))
)
SELECT partner_name, false AS is_new FROM dim_partner
UNION
SELECT delivery_partner, true FROM processed_events SEMI JOIN accepted USING (batch_date)
WHERE delivery_partner NOT IN (SELECT partner_name FROM dim_partner)
