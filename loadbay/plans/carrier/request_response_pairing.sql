-- uses: carrier_traffic
WITH ordered AS (
    SELECT *, lead(req_resp_id) OVER (
        PARTITION BY operation, session_id ORDER BY created_dttm, req_resp_id) AS next_id
    FROM carrier_traffic
)
SELECT q.req_resp_id AS request_id, q.operation, q.session_id, a.req_resp_id AS response_id,
       (epoch_us(a.created_dttm) - epoch_us(q.created_dttm)) // 1000 AS latency_ms,
       if(response_id IS NULL, NULL, coalesce(a.message, '') LIKE '%ERROR%') AS is_error
FROM ordered q
LEFT JOIN carrier_traffic a
       ON a.req_resp_id = q.next_id AND a.msg_type = 'RESPONSE' AND a.session_id IS NOT NULL
WHERE q.msg_type = 'REQUEST'
