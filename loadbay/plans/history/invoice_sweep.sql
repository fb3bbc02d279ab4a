-- uses: unreported_trailers
SELECT tc_shipment_id, ship_via, tc_shipment_id || '_202407010130' AS file_name, command
FROM unreported_trailers
WHERE invoice_date >= TIMESTAMP '2024-06-30 23:30:00'
