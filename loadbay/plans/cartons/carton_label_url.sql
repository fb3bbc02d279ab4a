-- uses: first_outbound_cartons, live_labels
SELECT tc_lpn_id,
       if(doc_id IS NULL, coalesce(tracking_nbr, c.tc_lpn_id, '0'), doc_url) AS label_value,
       CASE WHEN doc_id IS NOT NULL THEN 'document'
            WHEN tracking_nbr IS NOT NULL THEN 'tracking'
            WHEN lpn_id IS NOT NULL THEN 'number'
            ELSE 'none' END AS found_in,
       doc_id
FROM (SELECT DISTINCT tc_lpn_id FROM cartons)
LEFT JOIN first_outbound_cartons c USING (tc_lpn_id)
LEFT JOIN live_labels USING (tc_lpn_id)
