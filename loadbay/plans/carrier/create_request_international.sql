-- uses: ship_unit_fields, carton_declared_value, return_address, customs_declaration
SELECT lpn_id, tc_lpn_id, declared_value,
       concat('<CREATE_SHIP_UNITS_PARAMS>', opening_xml,
              '<OutboundPalletID>', pallet_xml, '</OutboundPalletID>', via_xml,
              '<ShipPointID>', replace(replace(replace(replace(replace(shippoint_id,
                  '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;'),
              '</ShipPointID>', weight_xml, '<DeclaredValue>', declared_value, '</DeclaredValue>',
              delivery_xml, address_xml, customs_xml, '<REFERENCE_NOTES>',
              '<SHIP_UNIT_REFERENCE_NOTES><ReferenceNoteType>REFERENCE1</ReferenceNoteType>',
              '<ReferenceNote>', number_xml, '</ReferenceNote></SHIP_UNIT_REFERENCE_NOTES>',
              '<SHIP_UNIT_REFERENCE_NOTES><ReferenceNoteType>REFERENCE2</ReferenceNoteType>',
              '<ReferenceNote>', number_xml, store_xml,
              '</ReferenceNote></SHIP_UNIT_REFERENCE_NOTES></REFERENCE_NOTES></SHIP_UNIT>',
              '<LabelOutputFileType>Buffer</LabelOutputFileType></CREATE_SHIP_UNITS_PARAMS>')
           AS payload
FROM ship_unit_fields
JOIN carton_declared_value USING (lpn_id)
JOIN return_address USING (lpn_id)
JOIN customs_declaration USING (lpn_id)
