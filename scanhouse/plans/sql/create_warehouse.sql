-- Rows and nulls of every column of the four tables.
WITH counts AS (
    SELECT 'dim_hub' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_hub
    UNION ALL BY NAME SELECT 'dim_partner' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_partner
    UNION ALL BY NAME SELECT 'dim_date' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_date
    UNION ALL BY NAME
    SELECT 'fact_shipment_events' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fact_shipment_events
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled)
