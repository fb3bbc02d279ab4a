-- uses: accepted_commands
SELECT printer,
       (row_number() OVER (PARTITION BY printer ORDER BY count(*) DESC, command_value))::INT
           AS place,
       command_value AS carton_number, count(*) AS prints,
       min(command_time) AS first_print, max(command_time) AS last_print
FROM accepted_commands
WHERE command_type = 'Printer'
GROUP BY printer, command_value
HAVING count(*) >= 2
QUALIFY place <= 10
