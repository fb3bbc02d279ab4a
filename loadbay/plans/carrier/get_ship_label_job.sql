-- uses: commands_for_xml, first_outbound_cartons, live_labels
SELECT feed_id, command_value AS carton_number,
       CASE WHEN lpn_id IS NULL THEN 'unknown_carton'
            WHEN doc_url LIKE 'http%' THEN 'has_label'
            WHEN c.tracking_nbr <> '0' THEN 'requested'
            ELSE 'untracked' END AS outcome,
       nullif(c.tracking_nbr, '0') AS tracking_nbr,
       if(outcome = 'has_label', doc_url, NULL) AS label_url,
       carton_session AS session_id,
       if(outcome = 'requested',
          concat('<SHIP_UNIT_LIST_PARAMS><CartonNumber>', value_xml, '</CartonNumber>',
                 '<TrackingNumber>', replace(replace(replace(replace(replace(c.tracking_nbr,
                     '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;'),
                 '</TrackingNumber>',
                 '<DistributionCenter>ADC</DistributionCenter></SHIP_UNIT_LIST_PARAMS>'),
          NULL) AS payload
FROM commands_for_xml
LEFT JOIN first_outbound_cartons c ON c.tc_lpn_id = command_value
LEFT JOIN live_labels USING (tc_lpn_id)
WHERE command_type = 'GetShipUnitLabel'
