WITH results (check_name, failed) AS (
    SELECT 'carton_shipment',
           tc_shipment_id <> '' AND tc_shipment_id NOT IN (SELECT tc_shipment_id FROM shipments)
    FROM cartons
    UNION ALL
    SELECT 'carton_store',
           NOT EXISTS (FROM facilities WHERE facility_alias_id = d_facility_alias_id)
    FROM cartons
    UNION ALL
    SELECT 'carton_number', lpn_id > min(lpn_id) OVER (PARTITION BY tc_lpn_id) FROM cartons
    UNION ALL
    SELECT 'line_carton', lpn_id NOT IN (SELECT lpn_id FROM cartons) FROM carton_lines
    UNION ALL
    SELECT 'line_item', NOT EXISTS (FROM item_bom WHERE item_id_hdr = item_id) FROM carton_lines
    UNION ALL
    SELECT 'line_size', coalesce(size_value, 0) < 1 FROM carton_lines
    UNION ALL
    SELECT 'history_shipment', tc_shipment_id NOT IN (SELECT tc_shipment_id FROM shipments)
    FROM shipment_history
)
SELECT check_name, count(r.check_name) AS rows_checked, count(*) FILTER (failed) AS rows_failed
FROM unnest(['carton_shipment', 'carton_store', 'carton_number', 'line_carton', 'line_item',
             'line_size', 'history_shipment']) AS checks (check_name)
LEFT JOIN results r USING (check_name)
GROUP BY check_name
