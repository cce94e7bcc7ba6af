-- The first row of `offered` for each event that the facts lack.
SELECT o.*
FROM offered o
ANTI JOIN fact_shipment_events f ON f.shipment_id = o.canonical_id AND f.event_time = o.utc_time AND f.status = o.status
QUALIFY row_number() OVER (PARTITION BY canonical_id, utc_time, status ORDER BY batch_date, ingest_seq) = 1
