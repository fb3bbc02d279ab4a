-- uses: shipment_headers, shipment_stats
WITH closed AS (
    SELECT coalesce(carrier, '(none)') AS c, coalesce(ship_via, '(none)') AS v,
           coalesce(strftime(created_dttm, '%Y-%m-%d'), '(none)') AS d,
           destination, cartons, weight, quantity, unnest([0, 1, 2, 3]) AS rollup_level
    FROM shipment_headers JOIN shipment_stats USING (tc_shipment_id)
    WHERE shipment_status = 80
)
SELECT rollup_level,
       if(rollup_level >= 1, c, '(all)') AS carrier,
       if(rollup_level >= 2, v, '(all)') AS ship_via,
       if(rollup_level >= 3, d, '(all)') AS created_day,
       count(*) AS shipment_count,
       count(DISTINCT destination) AS destinations,
       sum(cartons)::BIGINT AS cartons,
       sum(coalesce(weight, 0)) AS weight,
       sum(coalesce(quantity, 0))::BIGINT AS quantity
FROM closed
GROUP BY ALL
