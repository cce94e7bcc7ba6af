-- Every raw line with whether it is blank or malformed, and otherwise its eight event fields.
WITH objects AS (
    SELECT *, NOT regexp_matches(line_text, '[^\s\x0B\x{85}\p{Z}]') AS is_blank,
           CASE WHEN json_valid(line_text)
                THEN CASE WHEN json_type(line_text) = 'OBJECT' THEN line_text::JSON END END AS object
    FROM raw_lines
), records AS (
    SELECT *, CASE WHEN coalesce(json_type(object -> 'weight_kg'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
                   THEN object END AS record
    FROM objects
)
SELECT line_seq, batch_date, file_name, is_blank, record IS NULL AND NOT is_blank AS is_malformed,
       record ->> 'shipment_id' AS shipment_id, record ->> 'event_time' AS event_time,
       record ->> 'hub_code' AS hub_code, record ->> 'hub_city' AS hub_city,
       record ->> 'delivery_partner' AS delivery_partner, record ->> 'status' AS status,
       (record ->> 'weight_kg')::DOUBLE AS weight_kg, record ->> 'destination_pincode' AS destination_pincode
FROM records
