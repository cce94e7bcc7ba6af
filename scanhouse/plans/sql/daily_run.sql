-- The facts that the kept rows of all loadable batches add.
WITH kept AS (FROM $checked_raw_events WHERE is_kept), offered AS (FROM kept WHERE batch_date IN $loadable_batches)
FROM $added_facts
