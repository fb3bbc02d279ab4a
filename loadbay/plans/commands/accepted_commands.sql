-- The commands that pass parsing, with the session under which one about a carton is logged.
-- uses: command_log_ingest
SELECT *, try_cast(regexp_extract(command_value, '^[0-9]{1,18}$') AS BIGINT) AS carton_session
FROM command_log_ingest WHERE status = 'ok'
