-- uses: accepted_commands, first_outbound_cartons, trailer_close_scans
SELECT feed_id, command_value AS carton_number, tc_shipment_id,
       max(mod_date_time) FILTER (mod_date_time < command_time) AS closed_at,
       (epoch_us(command_time) - epoch_us(closed_at)) // 1000000 AS seconds_after,
       min(mod_date_time) FILTER (mod_date_time >= command_time) AS next_closed_at
FROM accepted_commands
JOIN first_outbound_cartons ON tc_lpn_id = command_value
JOIN trailer_close_scans USING (tc_shipment_id)
WHERE command_type = 'Printer'
GROUP BY feed_id, command_value, tc_shipment_id, command_time
HAVING closed_at IS NOT NULL
