-- uses: shipment_headers, shipment_partner_route, shipment_stats, trailer_close_dates
SELECT tc_shipment_id, shipment_id, shipment_status, bol, trailer_number, carrier, ship_via,
       destination, 'N' AS invoice_verified, TIMESTAMP '2024-07-01 01:30:00' AS last_updated_dttm,
       business_partner_id, route_alias_id, cartons, weight, quantity, nominal_qty,
       if(shipment_status = 80, close_date_first, NULL) AS close_date_first,
       if(shipment_status = 80, close_date_last, NULL) AS close_date_last,
       NULL::TIMESTAMP AS invoice_date
FROM shipment_headers
JOIN shipment_partner_route USING (tc_shipment_id)
JOIN shipment_stats USING (tc_shipment_id)
LEFT JOIN trailer_close_dates USING (tc_shipment_id)
