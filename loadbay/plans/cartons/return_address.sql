-- uses: outbound_cartons, facility_addresses
WITH entries AS (
    SELECT lpn_id, [p FOR p IN intl_params IF p.ship_via = c.ship_via][1] AS entry,
           coalesce(nullif(entry['return_store'], ''), d_facility_alias_id) AS return_alias
    FROM outbound_cartons c LEFT JOIN facilities ON facility_alias_id = d_facility_alias_id
    WHERE is_international
)
SELECT lpn_id, nullif(entry.shippoint_id, '') AS shippoint_id, return_alias,
       return_xml AS address_xml
FROM entries LEFT JOIN facility_addresses ON store = return_alias
