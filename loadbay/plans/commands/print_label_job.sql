-- uses: accepted_commands, carton_ship_via, carton_label_url
SELECT feed_id, command_value AS carton_number, printer, coalesce(v.ship_via, 'ERRR') AS ship_via,
       CASE WHEN v.ship_via IS NULL OR v.ship_via IN ('ERRR', 'DFLT') THEN 'error_label'
            WHEN v.ship_via = 'LOAD' THEN 'loaded_label'
            WHEN v.ship_via = 'SHPD' THEN 'shipped_label'
            WHEN v.ship_via IN ('INTL', 'CLSD', 'NSTR', 'LTLR') THEN 'notice_label'
            WHEN v.ship_via = 'UGRD' THEN 'upgrade'
            WHEN label_value IS NULL OR label_value = '0' THEN 'lookup_error'
            WHEN label_value LIKE 'http%' THEN 'fetch'
            WHEN label_value = command_value THEN 'create'
            ELSE 'get_label' END AS label_action,
       if(label_action = 'fetch', label_value, NULL) AS label_url,
       if(label_action = 'lookup_error', 2, NULL) AS error_code
FROM accepted_commands
LEFT JOIN carton_ship_via v ON v.tc_lpn_id = command_value
LEFT JOIN carton_label_url u ON u.tc_lpn_id = command_value
WHERE command_type = 'Printer'
