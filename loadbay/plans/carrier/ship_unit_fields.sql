-- The pieces of each packed outbound carton's create request, escaped for XML.
-- uses: outbound_cartons, deliver_to_address
WITH packed AS (
    SELECT lpn_id, sum(size_value)::BIGINT AS units FROM carton_lines GROUP BY ALL
), escaped AS (
    SELECT lpn_id, replace(replace(replace(replace(replace(
               coalesce(COLUMNS('tc_lpn_id|tc_parent_lpn_id|alias_id|ship_via'), ''),
               '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;')
    FROM outbound_cartons
)
SELECT lpn_id, units, e.tc_lpn_id AS number_xml, e.tc_parent_lpn_id AS pallet_xml,
       e.d_facility_alias_id AS store_xml, address_xml AS delivery_xml,
       concat('<SHIP_UNIT><CartonNumber>', e.tc_lpn_id, '</CartonNumber><DistributionCenter>',
              e.o_facility_alias_id, '</DistributionCenter><OrderNumber>', order_id,
              '</OrderNumber><Quantity>', units, '</Quantity><EstimatedWeight>', estimated_weight,
              '</EstimatedWeight><BillingAccountID>ADC</BillingAccountID><Status>LABELED</Status>')
           AS opening_xml,
       concat('<ShipVia>', e.ship_via, '</ShipVia>') AS via_xml,
       concat('<Weight>', weight, '</Weight>') AS weight_xml,
       concat(opening_xml, via_xml, weight_xml, delivery_xml, '</SHIP_UNIT>') AS unit_xml
FROM outbound_cartons
JOIN packed USING (lpn_id)
JOIN escaped e USING (lpn_id)
LEFT JOIN deliver_to_address USING (lpn_id)
