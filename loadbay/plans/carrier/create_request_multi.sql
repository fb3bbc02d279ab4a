-- uses: carton_list_split, ship_unit_fields
SELECT feed_id, count(unit_xml)::INT AS unit_count,
       concat('<CREATE_SHIP_UNITS_PARAMS>', string_agg(unit_xml, '' ORDER BY carton_number),
              '<LabelOutputFileType>Buffer</LabelOutputFileType></CREATE_SHIP_UNITS_PARAMS>')
           AS payload
FROM carton_list_split LEFT JOIN ship_unit_fields USING (lpn_id)
GROUP BY feed_id
