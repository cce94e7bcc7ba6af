-- The top-level keys of the lines that are one JSON object.
WITH objects AS (
    SELECT batch_date, list_distinct(json_keys(line_text)) AS keys, count(*) OVER (PARTITION BY batch_date) AS total
    FROM raw_lines
    WHERE CASE WHEN json_valid(line_text) THEN json_type(line_text) = 'OBJECT' END
)
SELECT batch_date, field_name, count(*) AS present_count, total - count(*) AS absent_count,
       field_name IN ('shipment_id', 'event_time', 'hub_code', 'hub_city', 'delivery_partner', 'status', 'weight_kg',
                      'destination_pincode') AS is_known,
       min(batch_date) OVER (PARTITION BY field_name) AS first_seen
FROM (SELECT batch_date, total, unnest(keys) AS field_name FROM objects)
GROUP BY batch_date, field_name, total
