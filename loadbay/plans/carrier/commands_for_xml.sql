-- The accepted commands with their value escaped for XML.
-- uses: accepted_commands
SELECT *, replace(replace(replace(replace(replace(command_value,
           '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;') AS value_xml
FROM accepted_commands
