-- uses: accepted_commands, carton_label_text, create_ship_unit_job, cancel_ship_unit_job
-- uses: load_trailer_job, manifest_trailer_job
SELECT 'label' AS document, tc_lpn_id AS subject, 1 AS part_num,
       arg_min(label_text, lpn_id) AS payload
FROM carton_label_text JOIN cartons USING (lpn_id)
WHERE tc_lpn_id IN (SELECT command_value FROM accepted_commands WHERE command_type = 'Printer')
GROUP BY tc_lpn_id
UNION
SELECT 'create', command_value, 1, payload
FROM create_ship_unit_job JOIN accepted_commands USING (feed_id)
WHERE route IN ('domestic', 'international')
UNION
SELECT 'cancel', carton_number, 1, payload
FROM cancel_ship_unit_job WHERE carton_number IN (SELECT tc_lpn_id FROM cartons)
UNION
SELECT 'load', tc_shipment_id, part_num, payload FROM load_trailer_job
UNION
SELECT 'manifest', tc_shipment_id, 1, payload
FROM manifest_trailer_job WHERE tc_shipment_id IN (SELECT tc_shipment_id FROM shipments)
