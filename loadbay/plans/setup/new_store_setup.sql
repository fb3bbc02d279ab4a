WITH store_numbers AS (
    SELECT code_id
    FROM (SELECT facility_alias_id AS code_id FROM facilities UNION SELECT code_id FROM setup_codes)
    WHERE length(code_id) = 4 AND code_id SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
), old_codes AS (
    SELECT code_id, code_value FROM setup_codes WHERE code_type = '537' AND qualifier = 'S'
), new_codes AS (
    SELECT code_id, 'Store ' || code_id AS code_value
    FROM store_numbers JOIN facilities ON facility_alias_id = code_id
    ANTI JOIN old_codes USING (code_id)
    WHERE facility_type_bits = 64 AND is_operational = 1
)
SELECT '537' AS code_type, code_id, 'S' AS qualifier, code_value,
       code_value || ' Nextup' AS code_desc, NULL::INT AS start_nbr, NULL::INT AS end_nbr
FROM new_codes
UNION
SELECT 'COUNTER', code_id, NULL, '8' || code_id, NULL, 1, 99999
FROM (FROM old_codes UNION ALL FROM new_codes) coded JOIN store_numbers USING (code_id)
WHERE code_value LIKE 'Store%'
  AND NOT EXISTS (FROM setup_codes c WHERE c.code_type = 'COUNTER' AND c.code_id = coded.code_id)
