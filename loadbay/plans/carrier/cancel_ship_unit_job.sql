-- uses: commands_for_xml
SELECT feed_id, command_type, command_value AS carton_number, carton_session AS session_id,
       concat('<SHIP_UNIT_LIST_PARAMS><CartonNumber>', value_xml, '</CartonNumber>',
              '<DistributionCenter>ADC</DistributionCenter></SHIP_UNIT_LIST_PARAMS>') AS payload
FROM commands_for_xml
WHERE command_type IN ('CancelShipUnit', 'UpgradeShipUnit')
