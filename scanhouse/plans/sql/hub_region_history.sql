-- A version for each change to another region, and one from the dimension for each hub without changes.
WITH versions AS (
    FROM $region_assignments
    WINDOW in_time AS (PARTITION BY hub_id ORDER BY effective_date)
    QUALIFY row_number() OVER in_time = 1 OR region IS DISTINCT FROM lag(region) OVER in_time
)
SELECT hub_id, hub_code, region, effective_date AS valid_from,
       lead(effective_date) OVER (PARTITION BY hub_id ORDER BY effective_date) AS valid_to,
       valid_to IS NULL AS is_current
FROM versions
UNION ALL
SELECT hub_id, hub_code, region, valid_from, NULL, true FROM dim_hub ANTI JOIN versions USING (hub_id)
