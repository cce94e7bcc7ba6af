-- Failures of each rule per batch and partner.
SELECT batch_date, delivery_partner, count(*) AS raw_rows, count(*) - count(shipment_id) AS missing_shipment_id,
       count(*) FILTER (weight_kg <= 0) AS invalid_weight, count(*) - count(hub_code) AS missing_hub_code,
       count(*) FILTER (is_quarantined) AS quarantined_rows,
       ((20000 * quarantined_rows + raw_rows) // (2 * raw_rows) * 0.01)::DECIMAL(5, 2) AS quarantine_pct
FROM $checked_raw_events
GROUP BY batch_date, delivery_partner
