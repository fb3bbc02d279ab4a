-- uses: outbound_cartons
SELECT h.tc_shipment_id, count(c.lpn_id) AS shipped_cartons,
       if(count(c.lpn_id) = 0, h.invoice_date, min(c.shipped_dttm)) AS invoice_date
FROM shipment_history h
LEFT JOIN outbound_cartons c ON c.tc_shipment_id = h.tc_shipment_id AND c.lpn_facility_status = 90
GROUP BY h.tc_shipment_id, h.invoice_date
