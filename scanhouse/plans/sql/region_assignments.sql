-- The change that counts for each known hub and effective date.
SELECT hub_id, hub_code, c.region, effective_date
FROM hub_region_changes c JOIN dim_hub USING (hub_code)
WHERE effective_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hub_id, effective_date
                           ORDER BY recorded_at DESC NULLS LAST, c.region DESC NULLS LAST) = 1
