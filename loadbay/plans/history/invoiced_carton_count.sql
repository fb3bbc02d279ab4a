-- uses: outbound_cartons
WITH named AS (
    SELECT tc_shipment_id FROM shipments
    UNION SELECT tc_shipment_id FROM cartons WHERE tc_shipment_id <> ''
)
SELECT tc_shipment_id,
       CASE WHEN count(shipment_id) = 0 THEN -8
            WHEN bool_or(lpn_facility_status = 90) THEN count(*) FILTER (lpn_facility_status = 90)
            WHEN bool_or(lpn_facility_status = 50) THEN -6
            WHEN count(lpn_id) > 0 THEN -5 END AS count_code
FROM named
LEFT JOIN shipments USING (tc_shipment_id)
LEFT JOIN outbound_cartons USING (tc_shipment_id)
GROUP BY tc_shipment_id
