-- uses: commands_for_xml
SELECT feed_id, command_type, command_value AS tc_shipment_id,
       try_cast(regexp_extract(command_value[3:10], '^[0-9]+$') AS BIGINT) AS session_id,
       concat('<ManifestTrailer><TrailerNumber>', value_xml, '</TrailerNumber>',
              '<DistributionCenter>ADC</DistributionCenter></ManifestTrailer>') AS payload
FROM commands_for_xml
WHERE command_type IN ('ManifestTrailer', 'LoadAndInvoice')
