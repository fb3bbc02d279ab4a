-- uses: setup_rows
WITH partnered_routes AS (
    SELECT r.setup_id, r.code_id AS route, p.code_value AS partner
    FROM setup_rows r JOIN setup_rows p USING (code_id)
    WHERE r.code_type = 'ROUTE' AND p.code_type = 'ROUTE_PARTNER'
    QUALIFY row_number() OVER (PARTITION BY r.setup_id ORDER BY p.setup_id) = 1
)
SELECT tc_shipment_id,
       CASE WHEN route IS NULL THEN NULL
            WHEN lane_name IN (SELECT code_id FROM setup_rows WHERE code_type = 'PARTNER')
                THEN lane_name
            ELSE partner END AS business_partner_id,
       route AS route_alias_id
FROM shipments LEFT JOIN partnered_routes ON setup_id = static_route_id
