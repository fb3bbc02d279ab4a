-- uses: live_labels
SELECT lpn_id, tc_lpn_id, nullif(tc_shipment_id, '') AS tc_shipment_id, lpn_facility_status,
       nullif(tracking_nbr, '') AS tracking_nbr, coalesce(line_count, 0) AS line_count,
       coalesce(item_count, 0) AS item_count, units,
       (SELECT count(*) FROM label_docs WHERE doc_type = '1' AND object_id = tc_lpn_id)
           AS doc_count,
       doc_id, doc_url
FROM cartons
LEFT JOIN (
    SELECT lpn_id, count(*) AS line_count, count(DISTINCT item_id) AS item_count,
           sum(size_value)::BIGINT AS units
    FROM carton_lines GROUP BY lpn_id
) USING (lpn_id)
LEFT JOIN live_labels USING (tc_lpn_id)
