-- uses: judged_incident_responses
SELECT response_id, request_key, verdict FROM judged_incident_responses
