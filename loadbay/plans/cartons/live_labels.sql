-- Each carton number's newest label document that is not void.
SELECT object_id AS tc_lpn_id, doc_id, nullif(doc_url, '') AS doc_url
FROM label_docs
WHERE doc_type = '1' AND stat_code < 99
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY doc_id DESC) = 1
