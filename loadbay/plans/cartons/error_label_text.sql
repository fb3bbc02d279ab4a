-- uses: carton_ship_via, carton_label_text
WITH blocks AS (
    SELECT tc_lpn_id, arg_min(label_text, lpn_id) AS block
    FROM carton_label_text JOIN cartons USING (lpn_id) GROUP BY ALL
)
SELECT tc_lpn_id, ship_via,
       CASE ship_via
           WHEN 'LOAD'
               THEN 'Carton is already loaded without tracking ID; new label can''t be generated'
           WHEN 'SHPD'
               THEN 'Carton is marked shipped without tracking ID; new label can''t be generated'
           WHEN 'INTL' THEN 'Label cannot be generated for International Cartons'
           ELSE 'Ship via returned as ' || ship_via || ', contact WMS Support' END AS error_text,
       concat('^XA^CF0,60,90^FO100,100^FB600,8,1,^FD', error_text,
              '^FS^FO0020,0820^GB778,003,3,B^FS', block, '^XZ') AS label_text
FROM carton_ship_via LEFT JOIN blocks USING (tc_lpn_id)
WHERE ship_via IN ('LOAD', 'SHPD', 'INTL', 'ERRR', 'DFLT')
