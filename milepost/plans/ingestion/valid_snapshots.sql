-- uses: judged_incident_responses
-- Accepted incident responses, and whether each wins its region and minute.
SELECT response_id, fetched_at, doc, request_key AS region, doc ->> '$.tm."@id"' AS traffic_model_id,
       date_trunc('minute', data_time) AS minute,
       strftime(data_time, '%Y-%m-%dT%H:%M:00') AS date,
       row_number() OVER (PARTITION BY region, date ORDER BY fetched_at DESC, response_id DESC) = 1 AS wins
FROM judged_incident_responses
WHERE verdict = 'ok'
