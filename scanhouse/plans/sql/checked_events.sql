-- The rows of `timed` with their id and weight as they would be stored, and the verdicts of both gates.
SELECT *,
       translate(lower(shipment_id), '{}-', '') AS digits,
       CASE WHEN regexp_full_match(digits, '[0-9a-f]{32}')
            THEN concat_ws('-', digits[1:8], digits[9:12], digits[13:16], digits[17:20], digits[21:32])
       END AS canonical_id,
       CASE WHEN abs(weight_kg) < 9999.995 THEN try_cast(weight_kg::VARCHAR AS DECIMAL(6, 2)) END AS stored_weight,
       coalesce(NOT isnan(weight_kg) AND stored_weight IS NULL, false) AS is_too_heavy,
       shipment_id IS NULL OR hub_code IS NULL OR coalesce(weight_kg <= 0, false) AS is_quarantined,
       coalesce(canonical_id IS NOT NULL AND utc_time IS NOT NULL AND NOT is_too_heavy
                AND length(hub_code) <= 20 AND length(hub_city) <= 100 AND length(delivery_partner) <= 100
                AND length(status) <= 30 AND length(coalesce(destination_pincode, '')) <= 10, false) AS is_storable
FROM timed
