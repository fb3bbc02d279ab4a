-- uses: totals_on_board, trailer_close_dates
SELECT tc_shipment_id, coalesce(t.cartons, 0) AS cartons, t.weight, t.quantity, t.nominal_qty,
       coalesce(h.close_date_first, c.close_date_first) AS close_date_first, c.close_date_last
FROM shipment_history h
LEFT JOIN totals_on_board t USING (tc_shipment_id)
LEFT JOIN trailer_close_dates c USING (tc_shipment_id)
