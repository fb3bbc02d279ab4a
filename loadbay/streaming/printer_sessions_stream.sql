-- uses: accepted_commands
WITH gaps AS (
    SELECT printer, command_time,
           command_time - lag(command_time) OVER (PARTITION BY printer ORDER BY command_time) AS gap
    FROM accepted_commands WHERE command_type = 'Printer' AND command_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 5 MINUTE)
                  OVER (PARTITION BY printer ORDER BY command_time) AS burst
    FROM gaps
)
SELECT printer, min(command_time) AS session_start, max(command_time) AS last_print,
       count(*) AS prints
FROM numbered
GROUP BY printer, burst
