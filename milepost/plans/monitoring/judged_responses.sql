-- uses: judged_incident_responses, judged_forecast_responses
-- The responses of both feeds with their polling interval, data time and verdict.
SELECT 'incidents' AS feed, 300 AS interval_seconds, response_id, request_key, fetched_at, data_time, verdict
FROM judged_incident_responses
UNION ALL
SELECT 'weather', 3600, response_id, request_key, fetched_at, data_time, verdict FROM judged_forecast_responses
