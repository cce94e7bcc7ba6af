-- For each row that lacks only a weight, the shipment's nearest earlier donor, or else its nearest later one.
WITH scans AS (
    SELECT *, CASE WHEN weight_kg > 0 AND isfinite(weight_kg) THEN ingest_seq END AS offer
    FROM raw_events
    WHERE shipment_id IS NOT NULL AND hub_code IS NOT NULL
), matched AS (
    SELECT *, coalesce(lag(offer IGNORE NULLS) OVER arrival, lead(offer IGNORE NULLS) OVER arrival) AS donor_seq
    FROM scans
    WINDOW arrival AS (PARTITION BY shipment_id ORDER BY batch_date, ingest_seq)
)
SELECT m.ingest_seq, m.shipment_id, m.donor_seq, donor.weight_kg AS repaired_weight_kg
FROM matched m LEFT JOIN raw_events donor ON donor.ingest_seq = m.donor_seq
WHERE m.weight_kg <= 0
