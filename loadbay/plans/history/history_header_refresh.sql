-- uses: shipment_headers
SELECT tc_shipment_id,
       len([1 FOR differs IN [h.bol <> s.bol, h.trailer_number <> s.trailer_number,
                              h.carrier <> s.carrier, h.ship_via <> s.ship_via,
                              h.destination <> s.destination] IF differs])::INT AS changed_fields,
       changed_fields = 5 AS refreshed,
       if(refreshed, s.bol, h.bol) AS bol,
       if(refreshed, s.trailer_number, h.trailer_number) AS trailer_number,
       if(refreshed, s.carrier, h.carrier) AS carrier,
       if(refreshed, s.ship_via, h.ship_via) AS ship_via,
       if(refreshed, s.destination, h.destination) AS destination
FROM (SELECT tc_shipment_id, destination, nullif(COLUMNS('bol|trailer_number|carrier|ship_via'), '')
      FROM shipment_history) h
LEFT JOIN shipment_headers s USING (tc_shipment_id)
