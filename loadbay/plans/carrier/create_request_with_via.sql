-- uses: first_outbound_cartons, ship_unit_fields, carton_ship_via, carton_label_text
WITH labelled AS (
    SELECT tc_lpn_id, lpn_id, v.ship_via, v.ship_via AS via_text, label_text
    FROM first_outbound_cartons
    JOIN carton_ship_via v USING (tc_lpn_id)
    LEFT JOIN carton_label_text USING (lpn_id)
    WHERE NOT is_international
), escaped AS (
    SELECT tc_lpn_id, lpn_id, ship_via, replace(replace(replace(replace(replace(COLUMNS('_text'),
               '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;')
    FROM labelled
)
SELECT tc_lpn_id, lpn_id, ship_via, label_text IS NOT NULL AS has_label,
       concat('<CREATE_SHIP_UNITS_PARAMS>', opening_xml, '<ShipVia>', via_text, '</ShipVia>',
              weight_xml, '<DataXML><Label4By2>' || label_text || '</Label4By2></DataXML>',
              delivery_xml, '</SHIP_UNIT>',
              '<LabelOutputFileType>Buffer</LabelOutputFileType></CREATE_SHIP_UNITS_PARAMS>')
           AS payload
FROM escaped JOIN ship_unit_fields USING (lpn_id)
