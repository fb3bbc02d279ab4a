-- Each request and response once, under the operation that it really belongs to.
SELECT DISTINCT *,
       if(message_context = 'MANIFEST TRAILER' AND message LIKE '%LoadShipUnitsResponse%',
          'LOAD SHIP UNITS', message_context) AS operation
FROM carrier_messages
WHERE msg_type IN ('REQUEST', 'RESPONSE')
