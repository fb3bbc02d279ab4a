-- uses: accepted_commands, first_outbound_cartons
WITH pieces AS (
    SELECT feed_id, string_split(command_value, ',') AS listed,
           generate_subscripts(listed, 1) AS place, unnest(listed) AS piece
    FROM accepted_commands WHERE command_type = 'CreateShipUnit' AND command_value LIKE '%,%'
)
SELECT feed_id, place::INT AS seq_no, nullif(piece, '') AS carton_number, lpn_id
FROM pieces LEFT JOIN first_outbound_cartons ON tc_lpn_id = piece
WHERE piece <> '' OR place < len(listed)
