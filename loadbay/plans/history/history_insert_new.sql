-- uses: history_full_row
SELECT * FROM history_full_row ANTI JOIN shipment_history USING (tc_shipment_id)
