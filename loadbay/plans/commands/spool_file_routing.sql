WITH files AS (
    SELECT DISTINCT feed_id, source_name, received_dttm,
           regexp_extract_all(regexp_extract(payload, '^[^\r\n]*'), '[^| \t]+') AS tokens
    FROM command_feed WHERE channel = 'SPOOL'
)
SELECT feed_id,
       if(tokens[2] = 'PPK_Label_2x4' AND len(tokens) > 2, 'command', 'passthrough') AS route,
       if(route = 'command', tokens[3], NULL) AS carton_number,
       'Printer|' || carton_number || '|' || coalesce(source_name, '') || '|' AS command,
       strftime(received_dttm, '%Y%m%d_%H%M') || ' : ' || command AS log_line
FROM files
