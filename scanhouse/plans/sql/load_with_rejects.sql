-- The first outcome that applies to each processed row.
SELECT ingest_seq, batch_date,
       CASE WHEN NOT is_storable THEN 'rejected'
            WHEN f.event_id IS NOT NULL THEN 'already_stored'
            WHEN row_number() OVER (PARTITION BY is_storable, canonical_id, utc_time, e.status
                                    ORDER BY batch_date, ingest_seq) > 1 THEN 'repeated'
            ELSE 'inserted' END AS outcome,
       CASE WHEN is_storable THEN f.event_id END AS stored_event_id
FROM $checked_processed_events e
LEFT JOIN fact_shipment_events f ON f.shipment_id = e.canonical_id AND f.event_time = e.utc_time AND f.status = e.status
