WITH scans AS (
    SELECT DISTINCT tc_shipment_id, scan_id, mod_date_time,
           tran_code = '001' AND menu_optn_name = 'RF Load Trailer' AS is_load,
           tran_code = '003' AND menu_optn_name = 'RF Close Trailer' AS is_close
    FROM shipments JOIN dock_scans ON ref_field_1 = tc_shipment_id AND mod_date_time > created_dttm
    WHERE tran_type = '800' AND whse = 'ADC'
)
SELECT tc_shipment_id, count(*) FILTER (is_load) AS load_scans,
       count(*) FILTER (is_close) AS close_scans,
       max(mod_date_time) FILTER (is_load) AS last_load,
       min(mod_date_time) FILTER (is_close) AS close_date_first,
       max(mod_date_time) FILTER (is_close) AS close_date_last,
       coalesce(close_date_last = max(mod_date_time), false) AS is_closed
FROM scans
WHERE is_load OR is_close
GROUP BY tc_shipment_id
