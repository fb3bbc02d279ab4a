-- uses: shipment_headers, trailer_close_dates, outbound_cartons
WITH trailers AS (
    SELECT coalesce(carrier, '(none)') AS carrier, created_dttm, close_date_first, close_date_last,
           (SELECT min(shipped_dttm) FROM outbound_cartons c
            WHERE c.tc_shipment_id = s.tc_shipment_id AND lpn_facility_status = 90) AS left_at
    FROM shipment_headers s JOIN trailer_close_dates USING (tc_shipment_id)
    WHERE shipment_status = 80
), durations AS (
    SELECT carrier, 'loading' AS stage, epoch_us(close_date_first) - epoch_us(created_dttm) AS us
    FROM trailers
    UNION ALL SELECT carrier, 'waiting', epoch_us(left_at) - epoch_us(close_date_last) FROM trailers
), sorted AS (
    SELECT carrier, stage, count(*) AS n, list(us // 1000000 ORDER BY us) AS spans
    FROM durations WHERE us >= 0 GROUP BY ALL
)
SELECT carrier, stage, n AS shipment_count, spans[(50 * n + 99) // 100] AS p50_seconds,
       spans[(95 * n + 99) // 100] AS p95_seconds, spans[n] AS max_seconds
FROM sorted
