-- uses: accepted_commands, invoiced_carton_count, shipment_headers, load_part_numbers
WITH parts AS (
    SELECT tc_shipment_id, carrier,
           unnest(range(1, ceil(count_code / 100)::INT + 1))::INT AS part_num
    FROM invoiced_carton_count JOIN shipment_headers USING (tc_shipment_id)
    WHERE count_code > 0 AND tc_shipment_id IN (
        SELECT command_value FROM accepted_commands
        WHERE command_type IN ('LoadShipUnits', 'LoadAndInvoice'))
), escaped AS (
    SELECT tc_shipment_id AS shipment, part_num, tc_lpn_id AS number,
           replace(replace(replace(replace(replace(COLUMNS('tc_shipment_id|carrier|tc_lpn_id'),
               '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;')
    FROM parts LEFT JOIN load_part_numbers USING (tc_shipment_id, part_num)
)
SELECT shipment AS tc_shipment_id, part_num, count(number)::INT AS carton_count,
       try_cast(regexp_extract(concat(shipment, part_num)[3:11], '^[0-9]+$') AS BIGINT)
           AS session_id,
       concat('<LOAD_SHIP_UNITS_PARAMS><TRAILER><DistributionCenter>ADC</DistributionCenter>',
              '<TrailerNumber>', e.tc_shipment_id, '</TrailerNumber>',
              '<CarrierID>' || carrier || '</CarrierID>', '</TRAILER>',
              string_agg('<CartonNumber>' || tc_lpn_id || '</CartonNumber>', '' ORDER BY number),
              '<DistributionCenter>ADC</DistributionCenter></LOAD_SHIP_UNITS_PARAMS>') AS payload
FROM escaped e
GROUP BY shipment, part_num, e.tc_shipment_id, carrier
