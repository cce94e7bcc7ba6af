-- The first valid record per batch and key, for batches without unreadable kept times.
WITH decoded AS $decoded_lines, sent AS (
    FROM decoded
    WHERE shipment_id IS NOT NULL AND hub_code IS NOT NULL AND coalesce(weight_kg > 0, true)
    QUALIFY row_number() OVER (PARTITION BY batch_date, shipment_id, event_time, status ORDER BY line_seq) = 1
), timed AS $timed_events
SELECT batch_date, shipment_id, utc_time AS event_time, hub_code, hub_city, delivery_partner, status, weight_kg,
       destination_pincode, utc_time::DATE AS event_date, hour(utc_time)::INT AS event_hour,
       status IS NOT DISTINCT FROM 'DELAYED' AS is_delayed
FROM timed
WHERE batch_date NOT IN (SELECT batch_date FROM timed WHERE event_time IS NOT NULL AND utc_time IS NULL)
