-- What is on board each shipment that has any lines there.
WITH aboard AS (
    SELECT c.tc_shipment_id, l.*
    FROM cartons c JOIN carton_lines l USING (lpn_id)
    WHERE c.inbound_outbound_indicator = 'O' AND c.lpn_facility_status IN (50, 90)
), packed AS (
    SELECT tc_shipment_id, sum(size_value)::BIGINT AS nominal_qty FROM aboard GROUP BY ALL
), unpacked AS (
    SELECT tc_shipment_id,
           count(DISTINCT lpn_id) AS cartons,
           sum(unit_weight_dtl::DECIMAL(38, 4) * quantity_dtl * size_value) AS weight,
           sum(quantity_dtl::BIGINT * size_value)::BIGINT AS quantity
    FROM aboard JOIN item_bom ON item_id_hdr = item_id
    GROUP BY ALL
)
SELECT * FROM packed LEFT JOIN unpacked USING (tc_shipment_id)
