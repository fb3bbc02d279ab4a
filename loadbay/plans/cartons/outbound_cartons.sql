-- Cartons, as opposed to pallets, on their way out, with empty text as null.
SELECT * REPLACE (
    nullif(tc_parent_lpn_id, '') AS tc_parent_lpn_id,
    nullif(tc_shipment_id, '') AS tc_shipment_id,
    nullif(ship_via, '') AS ship_via,
    nullif(tracking_nbr, '') AS tracking_nbr,
    nullif(d_facility_alias_id, '') AS d_facility_alias_id),
    coalesce(ship_via IN ('UTST', 'UTSA', 'UCEX', 'UCST'), false) AS is_international
FROM cartons
WHERE lpn_type = 1 AND inbound_outbound_indicator = 'O'
