-- uses: trailer_close_scans
SELECT tc_shipment_id, min(mod_date_time) AS close_date_first,
       max(mod_date_time) AS close_date_last, count(*) AS close_scans
FROM trailer_close_scans
GROUP BY ALL
