-- uses: outbound_cartons, setup_rows
SELECT lpn_detail_id, bom_id, lpn_id,
       (row_number() OVER (PARTITION BY lpn_id ORDER BY item_id_dtl, lpn_detail_id, bom_id))::INT
           AS line_number,
       nullif(tariff.commodity_code, '') AS commodity_code,
       nullif(tariff.item_name, '') AS item_name,
       (SELECT code_value FROM setup_rows WHERE code_type = 'COUNTRY' AND code_id = cntry_of_orgn
        ORDER BY setup_id LIMIT 1) AS origin_number,
       ceil(tariff.primary_conv::DECIMAL(38, 6) * size_value)::BIGINT AS primary_qty,
       nullif(tariff.primary_uom, '') AS primary_uom,
       ceil(coalesce(tariff.secondary_conv, tariff.primary_conv)::DECIMAL(38, 6)
            * size_value)::BIGINT AS secondary_qty,
       coalesce(nullif(tariff.secondary_uom, ''), primary_uom) AS secondary_uom,
       (unit_weight_dtl::DECIMAL(38, 4) * size_value * quantity_dtl * 0.0625)::DECIMAL(38, 8)
           AS weight_lb,
       price AS unit_price,
       price::DECIMAL(38, 2) * size_value AS total_amount
FROM outbound_cartons JOIN carton_lines USING (lpn_id) JOIN item_bom ON item_id_hdr = item_id
WHERE is_international AND distribution_order_dtl_id IS NOT NULL AND tariff IS NOT NULL
