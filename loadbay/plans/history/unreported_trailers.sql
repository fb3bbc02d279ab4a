-- Invoiced parcel shipments without a trailer report.
SELECT tc_shipment_id, ship_via, invoice_date,
       'LoadAndInvoice|' || tc_shipment_id || '|0|' AS command
FROM shipment_history
WHERE shipment_status >= 81 AND invoice_date IS NOT NULL AND ship_via <> ''
  AND NOT EXISTS (FROM label_docs WHERE doc_type = '3' AND object_id = tc_shipment_id)
  AND (carrier = 'ITGL' AND ship_via IN
           ('IUE1', 'IUE2', 'UE2D', 'IUEG', 'IUW1', 'IUW2', 'IUWG', 'IUA1', 'IUA2', 'IUAG')
       OR ship_via IN (
           SELECT code_id FROM setup_codes
           WHERE code_type = 'ALT_VIA' AND carrier_code = 'UPS' AND code_value <> code_id
             AND code_value IN ('UWGD', 'UW3D', 'UW2D', 'UW1D', 'UEGD', 'UE3D', 'UE2D', 'UE1D')))
