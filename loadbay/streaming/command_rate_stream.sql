-- uses: accepted_commands
SELECT command_time AS window_start, command_time + INTERVAL 1 MINUTE AS window_end, command_type,
       count(*) AS commands
FROM accepted_commands
WHERE command_time IS NOT NULL
GROUP BY ALL
