-- uses: outbound_cartons, facility_addresses
SELECT lpn_id, company_name, zip_code, country, delivery_xml AS address_xml
FROM outbound_cartons JOIN facility_addresses ON store = d_facility_alias_id
