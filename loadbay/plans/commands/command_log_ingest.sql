WITH lines AS (
    SELECT DISTINCT feed_id, regexp_extract(coalesce(payload, ''), '^[^\r\n\x03]*') AS line
    FROM command_feed WHERE channel = 'LINE'
), pieces AS (
    SELECT feed_id, regexp_extract(line, '^([0-9]{8}_[0-9]{4}) : ', 1) AS stamp,
           regexp_extract_all(regexp_replace(line, '^.*? : ', ''), '[^|]+') AS tokens
    FROM lines
)
SELECT feed_id,
       CASE WHEN len(tokens) < 3 THEN 'short'
            WHEN tokens[1] IN ('Printer', 'CreateShipUnit', 'CancelShipUnit', 'UpgradeShipUnit',
                               'GetShipUnitLabel', 'LoadShipUnits', 'ManifestTrailer',
                               'LoadAndInvoice') THEN 'ok'
            ELSE 'unknown' END AS status,
       try_strptime(stamp, '%Y%m%d_%H%M') AS command_time,
       if(status = 'short', NULL, tokens[1]) AS command_type,
       if(status = 'short', NULL, tokens[2]) AS command_value,
       tokens[3] AS printer
FROM pieces
