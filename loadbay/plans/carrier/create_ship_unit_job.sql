-- uses: accepted_commands, first_outbound_cartons, create_request_multi
-- uses: create_request_international, create_request_with_via
SELECT feed_id,
       CASE WHEN command_value LIKE '%,%' THEN 'multi'
            WHEN i.payload IS NOT NULL THEN 'international'
            WHEN d.payload IS NOT NULL THEN 'domestic'
            ELSE 'rejected' END AS route,
       coalesce(m.unit_count, if(route = 'rejected', 0, 1)) AS unit_count,
       carton_session AS session_id,
       coalesce(m.payload, i.payload, d.payload) AS payload
FROM accepted_commands
LEFT JOIN create_request_multi m USING (feed_id)
LEFT JOIN first_outbound_cartons c ON c.tc_lpn_id = command_value
LEFT JOIN create_request_international i ON i.lpn_id = c.lpn_id
LEFT JOIN create_request_with_via d ON d.lpn_id = c.lpn_id
WHERE command_type = 'CreateShipUnit'
