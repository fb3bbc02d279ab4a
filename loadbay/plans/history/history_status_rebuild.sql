-- uses: history_full_row
SELECT s.*,
       CASE WHEN h.shipment_status < 85 AND s.shipment_status = 120 THEN 'cancelled'
            WHEN h.shipment_status = 60 AND s.shipment_status = 80 THEN 'closed'
            WHEN h.last_updated_dttm >= TIMESTAMP '2024-06-30 21:30:00' THEN NULL
            WHEN h.shipment_status = 60 AND s.shipment_status = 60 THEN 'refresh_open'
            WHEN h.shipment_status = 80 AND s.shipment_status = 80
                 AND NOT EXISTS (FROM cartons WHERE outpt_shipment_id = s.tc_shipment_id)
                THEN 'refresh_closed' END AS reason
FROM history_full_row s JOIN shipment_history h ON h.tc_shipment_id = s.tc_shipment_id
WHERE reason IS NOT NULL
