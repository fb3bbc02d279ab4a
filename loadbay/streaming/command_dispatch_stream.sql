-- uses: accepted_commands
SELECT feed_id, command_type, command_value,
       if(command_type IN ('LoadShipUnits', 'ManifestTrailer', 'LoadAndInvoice'),
          'shipment', 'carton') AS subject,
       if(command_type = 'Printer', printer, NULL) AS printer,
       if(subject = 'shipment', command_value IN (SELECT tc_shipment_id FROM shipments),
          command_value IN (SELECT tc_lpn_id FROM cartons)) AS is_known
FROM accepted_commands
