-- The other keys of each processed record, with their values.
WITH sent AS (
    FROM $decoded_lines JOIN (SELECT line_seq, line_text FROM raw_lines) USING (line_seq)
    WHERE shipment_id IS NOT NULL AND hub_code IS NOT NULL AND coalesce(weight_kg > 0, true)
      AND batch_date IN (SELECT batch_date FROM $transform_batches)
    QUALIFY row_number() OVER (PARTITION BY batch_date, shipment_id, event_time, status ORDER BY line_seq) = 1
), members AS (
    SELECT *, unnest(map_entries(try_cast(try_cast(line_text AS JSON) AS MAP(VARCHAR, JSON)))) AS member
    FROM $timed_events
)
SELECT batch_date, shipment_id, utc_time AS event_time, status, member.key AS field_name,
       CASE WHEN json_type(member.value) = 'VARCHAR' THEN 'string'
            WHEN json_type(member.value) IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(json_type(member.value))
            ELSE 'number' END AS value_type,
       CASE WHEN value_type = 'string' THEN member.value ->> '$$' END AS text_value,
       CASE WHEN value_type <> 'string' THEN json(member.value)::VARCHAR END AS json_value
FROM members
WHERE json_type(member.value) <> 'NULL'
  AND member.key NOT IN ('shipment_id', 'event_time', 'hub_code', 'hub_city', 'delivery_partner', 'status',
                         'weight_kg', 'destination_pincode')
