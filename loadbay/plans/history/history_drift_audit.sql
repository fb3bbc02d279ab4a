-- uses: shipment_stats
SELECT tc_shipment_id, unnest(issues) AS issue, history_status, source_status
FROM (
    SELECT tc_shipment_id, h.shipment_status AS history_status, s.shipment_status AS source_status,
           CASE WHEN h.shipment_id IS NULL THEN ['missing']
                WHEN s.shipment_id IS NULL THEN ['orphan']
                ELSE list_distinct([
                    if(source_status = 60 AND coalesce(history_status, -1) <> 60
                       OR source_status = 80
                          AND coalesce(history_status, -1) NOT IN (60, 80, 81, 82, 83, 84, 85),
                       'stuck', NULL),
                    if(history_status BETWEEN 81 AND 84
                       AND coalesce(invoice_date < TIMESTAMP '2024-06-28 01:30:00', true),
                       'overdue', NULL),
                    if(history_status = 85 AND (h.cartons IS DISTINCT FROM t.cartons
                                                OR h.nominal_qty IS DISTINCT FROM t.nominal_qty),
                       'totals', NULL)])
           END AS issues
    FROM shipment_history h
    FULL JOIN shipments s USING (tc_shipment_id)
    LEFT JOIN shipment_stats t USING (tc_shipment_id)
)
