-- uses: carton_ship_via, first_outbound_cartons, setup_rows
SELECT r.setup_id, r.code_type, r.code_id, r.qualifier,
       count(v.rule_id) AS decided,
       count(v.rule_id) FILTER (v.ship_via IS DISTINCT FROM c.ship_via) AS rerouted,
       EXISTS (FROM setup_rows o
               WHERE o.setup_id < r.setup_id AND o.code_type = r.code_type AND o.code_id = r.code_id
                 AND o.qualifier = r.qualifier AND o.carrier_code = r.carrier_code) AS shadowed
FROM setup_rows r
LEFT JOIN carton_ship_via v ON v.rule_id = r.setup_id
LEFT JOIN first_outbound_cartons c USING (tc_lpn_id)
WHERE r.code_type IN ('ALT_VIA', 'STORE_VIA')
GROUP BY r.setup_id, r.code_type, r.code_id, r.qualifier, r.carrier_code
