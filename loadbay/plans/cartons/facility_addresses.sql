-- Each facility's two addresses as XML, and three of the delivery fields as they are.
WITH own AS (
    SELECT facility_alias_id AS store, nullif(COLUMNS('name|address|city|state|code'), '')
    FROM facilities
), record AS (
    SELECT nullif(COLUMNS(*), '')
    FROM (SELECT facility_alias_id AS store, store_record.* FROM facilities)
), plain AS (
    SELECT store, store AS code,
           coalesce(r.ship_contact, 'STORE ' || store) AS company,
           coalesce(r.facility_name, f.facility_name) AS individual,
           coalesce(f.facility_name, 'STORE ' || store) AS return_company,
           concat(contact_first_name, ' ', contact_surname) AS contact,
           coalesce(r.address_1, f.address_1) AS street,
           coalesce(r.address_2, f.address_2) AS line_1,
           coalesce(r.address_3, f.address_3) AS line_2,
           coalesce(r.city, f.city) AS town,
           coalesce(r.state_prov, f.state_prov) AS state,
           coalesce(r.postal_code, f.postal_code) AS zip,
           if(coalesce(r.country_code, f.country_code) = 'CA', 'CANADA', 'UNITED STATES') AS country
    FROM own f JOIN record r USING (store)
), escaped AS (
    SELECT store, replace(replace(replace(replace(replace(coalesce(COLUMNS(* EXCLUDE store), ''),
               '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;')
    FROM plain
)
SELECT store, p.company AS company_name, p.zip AS zip_code, p.country,
       format('<StreetAddress>{}</StreetAddress><Address1>{}</Address1><Address2>{}</Address2>'
              || '<City>{}</City><State>{}</State><ZIPCode>{}</ZIPCode><Country>{}</Country>'
              || '<PhoneNumber>{}</PhoneNumber>',
              e.street, e.line_1, e.line_2, e.town, e.state, e.zip, e.country, e.zip) AS postal,
       format('<ADDRESS><Class>DELIVER_TO</Class><AddressCode>{}</AddressCode>'
              || '<CompanyName>{}</CompanyName><IndividualName>{}</IndividualName>{}</ADDRESS>',
              e.code, e.company, e.individual, postal) AS delivery_xml,
       format('<ADDRESS><Class>RETURN</Class><CompanyName>{}</CompanyName>'
              || '<IndividualName>{}</IndividualName>{}</ADDRESS>',
              e.return_company, e.contact, postal) AS return_xml
FROM plain p JOIN escaped e USING (store)
