WITH closed AS (
    SELECT tc_shipment_id, h.shipment_id IS NULL AS is_new, h.shipment_status AS stored
    FROM shipments s LEFT JOIN shipment_history h USING (tc_shipment_id)
    WHERE s.shipment_status = 80
), raised AS (
    SELECT tc_shipment_id, 'closed' AS event_type FROM closed WHERE stored = 60
    UNION ALL
    SELECT tc_shipment_id, 'invoiced' FROM closed
    WHERE (is_new OR stored IN (60, 80))
      AND tc_shipment_id IN (SELECT outpt_shipment_id FROM cartons)
)
SELECT *, (row_number() OVER (PARTITION BY tc_shipment_id ORDER BY event_type))::INT AS seq_no,
       TIMESTAMP '2024-07-01 01:30:00' AS event_time
FROM raised
