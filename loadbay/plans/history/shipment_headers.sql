-- Shipments under the history's column names.
SELECT tc_shipment_id, shipment_id, shipment_status,
       nullif(bill_of_lading_number, '') AS bol,
       nullif(trailer_number, '') AS trailer_number,
       coalesce(nullif(dsg_carrier_code, ''), nullif(assigned_carrier_code, '')) AS carrier,
       nullif(assigned_ship_via, '') AS ship_via,
       d_facility_id AS destination,
       created_dttm
FROM shipments
