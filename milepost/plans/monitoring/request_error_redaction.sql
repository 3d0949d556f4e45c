SELECT feed, response_id, request_key,
       regexp_replace(error, '([?&]key=)[^&[:space:]]+|(/forecast/)[^/[:space:]]+', '\1\2***', 'g') AS safe_error,
       safe_error <> error AS changed
FROM (SELECT 'incidents' AS feed, * FROM incident_responses UNION ALL SELECT 'weather', * FROM forecast_responses)
WHERE error IS NOT NULL
