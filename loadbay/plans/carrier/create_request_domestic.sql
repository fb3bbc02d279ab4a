-- uses: outbound_cartons, ship_unit_fields
SELECT lpn_id, tc_lpn_id, units,
       concat('<CREATE_SHIP_UNITS_PARAMS>', unit_xml,
              '<LabelOutputFileType>Buffer</LabelOutputFileType></CREATE_SHIP_UNITS_PARAMS>')
           AS payload
FROM outbound_cartons JOIN ship_unit_fields USING (lpn_id)
WHERE NOT is_international
