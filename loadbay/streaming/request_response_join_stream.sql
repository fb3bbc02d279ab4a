-- uses: carrier_traffic
SELECT q.req_resp_id AS request_id, q.operation, q.session_id, a.req_resp_id AS response_id,
       (epoch_us(a.created_dttm) - epoch_us(q.created_dttm)) // 1000 AS latency_ms,
       response_id IS NULL AS timed_out
FROM carrier_traffic q
LEFT JOIN carrier_traffic a
       ON a.msg_type = 'RESPONSE' AND a.operation = q.operation AND a.session_id = q.session_id
      AND a.created_dttm BETWEEN q.created_dttm AND q.created_dttm + INTERVAL 60 SECOND
WHERE q.msg_type = 'REQUEST'
QUALIFY row_number() OVER (PARTITION BY q.req_resp_id ORDER BY a.created_dttm, a.req_resp_id) = 1
