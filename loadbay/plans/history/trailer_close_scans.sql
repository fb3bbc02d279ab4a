-- The scans that closed a shipment's trailer, once each.
SELECT DISTINCT tc_shipment_id, scan_id, mod_date_time
FROM shipments JOIN dock_scans ON ref_field_1 = tc_shipment_id AND mod_date_time > created_dttm
WHERE tran_type = '800' AND tran_code = '003' AND menu_optn_name = 'RF Close Trailer'
  AND whse = 'ADC'
