SELECT 'is_number' AS helper, scan_id AS row_id,
       if(coalesce(ref_field_1, '') SIMILAR TO '( *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *)?',
          '1', '0') AS answer
FROM dock_scans
UNION
SELECT 'site_code', lpn_id, if(misc_instr_code_5 IN ('GE', 'GW'), misc_instr_code_5, 'AV')
FROM cartons
UNION
SELECT 'xml_escape', feed_id, replace(replace(replace(replace(replace(nullif(payload, ''),
           '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;')
FROM command_feed
