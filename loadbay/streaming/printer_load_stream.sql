-- uses: accepted_commands
WITH windowed AS (
    SELECT *,
           command_time - to_minutes(minute(command_time) % 5 + unnest([0, 5, 10])) AS window_start
    FROM accepted_commands WHERE command_type = 'Printer' AND command_time IS NOT NULL
)
SELECT printer, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       count(*) AS prints, count(DISTINCT command_value) AS distinct_cartons
FROM windowed
GROUP BY ALL
