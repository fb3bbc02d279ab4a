-- uses: outbound_cartons, customs_items
WITH items AS (
    SELECT i.lpn_id, line_number, array_to_string([
        format('<{0}>{1}</{0}>', f[1], replace(replace(replace(replace(replace(coalesce(f[2], ''),
            '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;'))
        FOR f IN [
            ['ExportClassID', commodity_code], ['MasterItemID', item_name],
            ['ItemDescription', tariff.description], ['CI_LineNumber', line_number::TEXT],
            ['CI_OriginISOCountryNumber', origin_number], ['CI_Quantity', primary_qty::TEXT],
            ['CI_QuantityUM', primary_uom], ['CI_Weight', weight_lb::TEXT],
            ['CI_UnitPrice', unit_price::TEXT], ['TotalAmount', total_amount::TEXT],
            ['SED_ScheduleBDescription', tariff.hts_description],
            ['SED_ScheduleBQty', size_value::TEXT], ['SED_ScheduleBUM', primary_uom],
            ['SED_ScheduleBSecondaryQty', secondary_qty::TEXT],
            ['SED_ScheduleBSecondaryUM', secondary_uom], ['SED_Weight', weight_lb::TEXT]]],
        '') AS item
    FROM customs_items i JOIN carton_lines USING (lpn_detail_id) JOIN item_bom USING (bom_id)
)
SELECT lpn_id, count(item)::INT AS item_count,
       concat('<INTERNATIONAL_SHIP_UNIT><CO_GenerationType>HOST</CO_GenerationType>',
              '<CI_GenerationType>HOST</CI_GenerationType>',
              '<CI_ReasonForExport>Sale</CI_ReasonForExport><CI_TermsOfSale>FOB</CI_TermsOfSale>',
              '<CurrencyCode>USD</CurrencyCode>',
              '<SED_GenerationType>SHIPPING SYSTEM AES</SED_GenerationType>',
              '<SED_PartiesToTransaction>Y</SED_PartiesToTransaction>',
              string_agg('<ITEM>' || item || '</ITEM>', '' ORDER BY line_number),
              '</INTERNATIONAL_SHIP_UNIT>') AS customs_xml
FROM outbound_cartons LEFT JOIN items USING (lpn_id)
WHERE is_international
GROUP BY lpn_id
