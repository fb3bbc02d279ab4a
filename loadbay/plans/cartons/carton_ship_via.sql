-- uses: first_outbound_cartons, setup_rows
WITH judged AS (
    SELECT *, if(misc_instr_code_5 IN ('GE', 'GW'), misc_instr_code_5, 'AV') AS site,
           CASE WHEN lpn_facility_status = 50 THEN 'LOAD'
                WHEN lpn_facility_status = 90 THEN 'SHPD'
                WHEN lpn_facility_status > 51 THEN 'ERRR'
                WHEN is_international OR 'UPS' = (
                    SELECT carrier_code FROM setup_rows
                    WHERE code_type = 'VIA' AND code_id = ship_via
                    ORDER BY setup_id LIMIT 1) THEN ship_via END AS settled
    FROM first_outbound_cartons
), ruled AS (
    SELECT tc_lpn_id, setup_id, code_value
    FROM judged JOIN setup_rows
      ON qualifier = site
     AND (code_type = 'STORE_VIA' AND code_id = d_facility_alias_id
          OR code_type = 'ALT_VIA' AND code_id = coalesce(ship_via, 'DFLT'))
    WHERE settled IS NULL AND carrier_code = 'UPS'
    QUALIFY row_number() OVER (PARTITION BY tc_lpn_id ORDER BY code_type DESC, setup_id) = 1
)
SELECT tc_lpn_id, site,
       if(lpn_id IS NULL, 'ERRR',
          coalesce(settled, regexp_replace(code_value, '^IU([EWA][12G])$', 'U\1D'), 'DFLT'))
           AS ship_via,
       setup_id AS rule_id
FROM (SELECT DISTINCT tc_lpn_id FROM cartons)
LEFT JOIN judged USING (tc_lpn_id)
LEFT JOIN ruled USING (tc_lpn_id)
