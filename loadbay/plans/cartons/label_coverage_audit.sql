-- uses: outbound_cartons, live_labels
SELECT coalesce(d_facility_alias_id, '(none)') AS store,
       nullif(any_value(facility_name), '') AS facility_name,
       count(*) AS carton_count,
       count(*) FILTER (tracking_nbr IS NULL) AS untracked,
       count(tracking_nbr) FILTER (coalesce(doc_url, '') NOT LIKE 'http%') AS unlabelled,
       count(tracking_nbr) FILTER (doc_url LIKE 'http%') AS covered,
       covered / carton_count AS coverage
FROM outbound_cartons
LEFT JOIN live_labels USING (tc_lpn_id)
LEFT JOIN facilities ON facility_alias_id = d_facility_alias_id
WHERE lpn_facility_status IN (50, 90)
GROUP BY store
