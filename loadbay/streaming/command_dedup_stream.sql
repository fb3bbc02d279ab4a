-- Any member may stand for its group; within one batch the stream keeps the lowest feed_id.
-- uses: accepted_commands
SELECT coalesce(command_time, date_trunc('minute', received_dttm)) AS command_minute,
       command_type, command_value, printer, min(feed_id) AS feed_id
FROM accepted_commands JOIN command_feed USING (feed_id)
GROUP BY ALL
