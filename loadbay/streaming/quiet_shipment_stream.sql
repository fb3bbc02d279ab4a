WITH watched AS (
    SELECT tc_shipment_id, last_updated_dttm, created_dttm,
           if(shipment_status = 60, 'refresh_open', 'refresh_closed') AS reason
    FROM shipments JOIN shipment_history USING (tc_shipment_id, shipment_status)
    WHERE shipment_status = 60 OR (shipment_status = 80 AND NOT EXISTS (
        FROM cartons WHERE outpt_shipment_id = shipments.tc_shipment_id))
), updates AS (
    SELECT tc_shipment_id, reason, last_updated_dttm AS quiet_since FROM watched
    UNION
    SELECT tc_shipment_id, reason, mod_date_time
    FROM watched JOIN dock_scans ON ref_field_1 = tc_shipment_id
    WHERE tran_type = '800' AND whse = 'ADC' AND mod_date_time > created_dttm
      AND mod_date_time > last_updated_dttm AND mod_date_time <= TIMESTAMP '2024-07-01 01:30:00'
)
SELECT tc_shipment_id, quiet_since, quiet_since + INTERVAL 4 HOURS AS due_at,
       lead(quiet_since) OVER (PARTITION BY tc_shipment_id ORDER BY quiet_since) AS resumed_at,
       reason
FROM updates
QUALIFY due_at < coalesce(resumed_at, TIMESTAMP '2024-07-01 01:30:00')
