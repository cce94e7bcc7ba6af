-- One count per table and rule, turned into rows.
WITH counts AS (
    SELECT 'dim_hub' AS table_name, count(*) - count(COLUMNS('hub_id|hub_code|hub_city')) AS 'not_null:\0',
           count(*) FILTER (length(hub_code) > 20) AS "max_length:hub_code",
           count(*) FILTER (length(hub_city) > 100) AS "max_length:hub_city",
           count(*) FILTER (length(region) > 50) AS "max_length:region",
           count(*) - count(DISTINCT [hub_id]) AS "unique:hub_id",
           count(*) - count(DISTINCT [hub_code]) AS "unique:hub_code"
    FROM dim_hub
    UNION ALL BY NAME
    SELECT 'dim_partner' AS table_name, count(*) - count(COLUMNS('.+')) AS 'not_null:\0',
           count(*) FILTER (length(partner_name) > 100) AS "max_length:partner_name",
           count(*) - count(DISTINCT [partner_id]) AS "unique:partner_id",
           count(*) - count(DISTINCT [partner_name]) AS "unique:partner_name"
    FROM dim_partner
    UNION ALL BY NAME
    SELECT 'dim_date' AS table_name, count(*) - count(COLUMNS('.+')) AS 'not_null:\0',
           count(*) - count(DISTINCT [date_key]) AS "unique:date_key"
    FROM dim_date
    UNION ALL BY NAME
    SELECT 'fact_shipment_events' AS table_name,
           count(*) - count(COLUMNS('event_id|shipment_id|event_time|status')) AS 'not_null:\0',
           count(*) FILTER (length(status) > 30) AS "max_length:status",
           count(*) FILTER (length(destination_pincode) > 10) AS "max_length:destination_pincode",
           count(*) - count(DISTINCT [event_id]) AS "unique:event_id",
           count(*) - count(DISTINCT (shipment_id, event_time, status)) AS "unique:shipment_id,event_time,status"
    FROM fact_shipment_events
)
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME rule VALUE violations)
