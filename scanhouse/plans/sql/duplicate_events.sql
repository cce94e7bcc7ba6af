-- Keys, as sent, that several valid raw events share.
SELECT shipment_id, event_time, status, count(*) AS copies
FROM $checked_raw_events
WHERE NOT is_quarantined
GROUP BY ALL
HAVING copies > 1
