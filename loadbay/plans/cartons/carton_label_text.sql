-- uses: setup_rows
WITH places AS (
    SELECT * FROM facilities
    QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY facility_alias_id) = 1
), fields AS (
    SELECT lpn_id, tc_lpn_id AS n, n[3:5] AS a, n[3:10] AS b,
           if(length(n) >= 5, right(n, 5), NULL) AS c,
           if(country_code = 'US', postal_code[1:5], '11111') AS z,
           if(length(tc_reference_lpn_id) >= 4, right(tc_reference_lpn_id, 4), NULL) AS r,
           code_id AS t, d_facility_alias_id AS s
    FROM cartons
    JOIN places ON facility_id = d_facility_id
    LEFT JOIN setup_rows ON code_type = 'ROUTE' AND setup_id = static_route_id
)
SELECT lpn_id,
       concat('^FO20,850^BY4,2.5^B2N,171,N,N,N^FD', n, '^FS^FT20,1050^A0N,23,32^FD', n, '^FS',
              '^FO530,850^GB234,84,2^FS^FT550,915^A0N,68,94^FD' || r || '^FS',
              '^FT580,1030^A0N,79,109^FD' || t || '^FS',
              '^FO480,1055^BY2,2.5^B2N,75,N,N,N^FD', a, b, z,
              '^FS^FT480,1165^A0N,23,32^FD', a, ' ', a, ' ', c, ' ', z,
              '^FS^FT70,1160^A0N,79,109^FD', s, '^FS') AS label_text,
       concat('^FO30,950^BY4,2.5^B2N,171,N,N,N^FD', n, '^FS^FT30,1142^A0N,23,32^FD', n, '^FS',
              '^FO540,950^GB234,84,2^FS^FT570,1015^A0N,68,94^FD' || r || '^FS',
              '^FT600,1100^A0N,79,109^FD' || t || '^FS',
              '^FO515,1115^BY2,2.5^B2N,75,N,N,N^FD', a, b, z,
              '^FS^FT500,1215^A0N,23,32^FD', a, ' ', a, ' ', c, ' ', z,
              '^FS^FT80,1210^A0N,79,109^FD', s, '^FS') AS low_label_text
FROM fields
