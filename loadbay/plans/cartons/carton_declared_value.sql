-- uses: outbound_cartons
SELECT c.lpn_id, tc_lpn_id, count(lpn_detail_id) AS order_lines,
       count(lpn_detail_id) - count(price) AS unpriced_lines,
       sum(coalesce(price, 0)::DECIMAL(38, 2) * size_value) AS declared_value
FROM outbound_cartons c
LEFT JOIN carton_lines l ON l.lpn_id = c.lpn_id AND distribution_order_dtl_id IS NOT NULL
GROUP BY c.lpn_id, tc_lpn_id
