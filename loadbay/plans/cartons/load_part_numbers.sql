WITH control AS (
    SELECT trim(arg_min(coalesce(code_value, ''), setup_id)[5:8], ' ') AS flags,
           if(flags SIMILAR TO '0*[1-9][0-9]*', try_cast(flags AS INT), 100) AS part_size
    FROM setup_codes WHERE code_type = 'WSP' AND code_id = 'WSP'
)
SELECT lpn_id, tc_lpn_id, tc_shipment_id,
       rank() OVER (PARTITION BY tc_shipment_id ORDER BY tc_lpn_id) AS carton_rank,
       ceil(carton_rank / (SELECT part_size FROM control))::INT AS part_num
FROM cartons
WHERE tc_company_id = 1 AND inbound_outbound_indicator = 'O' AND lpn_facility_status >= 50
  AND tc_shipment_id <> ''
