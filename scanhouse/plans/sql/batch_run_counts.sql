-- Each batch's rows by fate, its outcome, and the facts that it adds.
WITH events AS $checked_raw_events, kept AS (FROM events WHERE is_kept), loadable AS $loadable_batches,
offered AS (FROM kept SEMI JOIN loadable USING (batch_date)),
inserted AS (SELECT batch_date, count(*) AS added FROM $unstored_events GROUP BY ALL)
SELECT batch_date, count(*) AS raw_rows, count(*) FILTER (is_quarantined) AS quarantined_rows,
       count(*) FILTER (NOT is_quarantined AND NOT is_kept) AS duplicate_rows, count(*) FILTER (is_kept) AS kept_rows,
       CASE WHEN bool_or(is_kept AND event_time IS NOT NULL AND utc_time IS NULL) THEN 'transform_failed'
            WHEN kept_rows = 0 OR batch_date IN (FROM loadable) THEN 'loaded' ELSE 'load_refused' END AS outcome,
       coalesce(max(added), 0) AS inserted_rows
FROM events LEFT JOIN inserted USING (batch_date)
GROUP BY batch_date
