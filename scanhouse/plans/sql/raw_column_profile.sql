-- Each field's values as text, profiled per batch.
SELECT batch_date, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       (max(length(value)) FILTER (column_name <> 'weight_kg'))::INT AS max_length
FROM (SELECT * REPLACE ((weight_kg + 0)::VARCHAR AS weight_kg) FROM $land_raw_events)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
GROUP BY batch_date, column_name
