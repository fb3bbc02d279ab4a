-- uses: accepted_commands, carton_ship_via, carton_label_url, live_labels, invoiced_carton_count
WITH numbers AS (
    SELECT tc_lpn_id FROM cartons
    UNION SELECT object_id FROM label_docs WHERE doc_type = '1' AND object_id != ''
    UNION SELECT command_value FROM accepted_commands WHERE command_type = 'Printer'
), trailers AS (
    SELECT tc_shipment_id FROM invoiced_carton_count
    UNION SELECT command_value FROM accepted_commands
    WHERE command_type IN ('LoadShipUnits', 'LoadAndInvoice')
)
SELECT 'ship_via' AS lookup, tc_lpn_id AS lookup_key, coalesce(ship_via, 'ERRR') AS answer
FROM numbers LEFT JOIN carton_ship_via USING (tc_lpn_id)
UNION ALL
SELECT 'label_url', tc_lpn_id,
       CASE WHEN found_in IS NOT NULL THEN label_value
            WHEN live.doc_id IS NOT NULL THEN doc_url
            ELSE '0' END
FROM numbers
LEFT JOIN carton_label_url USING (tc_lpn_id)
LEFT JOIN live_labels live USING (tc_lpn_id)
UNION ALL
SELECT 'invoiced_count', tc_shipment_id,
       if(counted.tc_shipment_id IS NULL, '-8', count_code::VARCHAR)
FROM trailers LEFT JOIN invoiced_carton_count counted USING (tc_shipment_id)
