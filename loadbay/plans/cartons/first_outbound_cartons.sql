-- The carton that each number stands for.
-- uses: outbound_cartons
SELECT * FROM outbound_cartons
QUALIFY row_number() OVER (PARTITION BY tc_lpn_id ORDER BY lpn_id) = 1
