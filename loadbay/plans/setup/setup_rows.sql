-- The setup table with empty text as null.
SELECT setup_id, code_type, nullif(code_id, '') AS code_id, nullif(qualifier, '') AS qualifier,
       nullif(carrier_code, '') AS carrier_code, nullif(code_value, '') AS code_value
FROM setup_codes
