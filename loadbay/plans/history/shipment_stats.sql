-- uses: totals_on_board
SELECT tc_shipment_id, coalesce(cartons, 0) AS cartons, weight, quantity, nominal_qty
FROM shipments LEFT JOIN totals_on_board USING (tc_shipment_id)
