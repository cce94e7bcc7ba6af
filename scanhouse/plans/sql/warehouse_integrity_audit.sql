-- One count per check, turned into rows.
FROM (
    SELECT count(*) - count(hub_id) AS null_hub, count(*) - count(partner_id) AS null_partner,
           count(*) - count(date_key) AS null_date,
           count(hub_id) FILTER (hub_id NOT IN (SELECT hub_id FROM dim_hub)) AS unknown_hub,
           count(partner_id) FILTER (partner_id NOT IN (SELECT partner_id FROM dim_partner)) AS unknown_partner,
           count(date_key) FILTER (date_key NOT IN (SELECT date_key FROM dim_date)) AS unknown_date,
           count(*) FILTER (date_key <> event_time::DATE) AS date_mismatch,
           count(*) FILTER (is_delayed IS DISTINCT FROM (status = 'DELAYED')) AS delay_flag_mismatch,
           count(*) FILTER (NOT regexp_full_match(shipment_id, '[0-9a-f]{8}(-[0-9a-f]{4}){4}[0-9a-f]{8}'))
               AS bad_shipment_id,
           count(*) FILTER (status NOT IN ('PICKED_UP', 'IN_TRANSIT', 'AT_HUB', 'OUT_FOR_DELIVERY',
                                           'DELIVERED', 'DELAYED')) AS unknown_status
    FROM fact_shipment_events
) UNPIVOT (violations FOR check_name IN (COLUMNS(*)))
