-- uses: history_header_refresh, history_stat_refresh
SELECT tc_shipment_id, shipment_id, shipment_status,
       r.bol, r.trailer_number, r.carrier, r.ship_via, r.destination,
       nullif(invoice_verified, '') AS invoice_verified, last_updated_dttm,
       nullif(business_partner_id, '') AS business_partner_id,
       nullif(route_alias_id, '') AS route_alias_id,
       t.cartons, t.weight, t.quantity, t.nominal_qty, t.close_date_first, t.close_date_last,
       invoice_date
FROM shipment_history
JOIN history_header_refresh r USING (tc_shipment_id)
JOIN history_stat_refresh t USING (tc_shipment_id)
WHERE shipment_status = 85 AND last_updated_dttm < TIMESTAMP '2024-06-30 01:30:00'
  AND invoice_date > TIMESTAMP '2024-06-28 01:30:00'
