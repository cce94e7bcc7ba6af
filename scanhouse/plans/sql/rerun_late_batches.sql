-- Each batch's counts after a transform of its punctual rows and after one of all its rows.
WITH events AS (SELECT *, landed_at::DATE - batch_date > 1 AS is_late FROM $checked_raw_events), passes AS (
    SELECT batch_date, with_late,
           count(DISTINCT (shipment_id, event_time, status)) FILTER (NOT is_quarantined) AS kept,
           count(*) FILTER (is_quarantined) AS quarantined
    FROM (SELECT *, unnest(CASE WHEN is_late THEN [true] ELSE [false, true] END) AS with_late FROM events)
    GROUP BY ALL
    HAVING NOT bool_or(NOT is_quarantined AND event_time IS NOT NULL AND utc_time IS NULL)
)
SELECT batch_date, was_rerun, coalesce(punctual.kept, 0) AS first_processed_rows,
       coalesce(whole.kept, punctual.kept, 0) AS processed_rows,
       coalesce(whole.quarantined, punctual.quarantined, 0) AS quarantined_rows
FROM (SELECT batch_date, bool_or(is_late) AS was_rerun FROM events GROUP BY ALL)
LEFT JOIN (FROM passes WHERE NOT with_late) punctual USING (batch_date)
LEFT JOIN (FROM passes WHERE with_late) whole USING (batch_date)
