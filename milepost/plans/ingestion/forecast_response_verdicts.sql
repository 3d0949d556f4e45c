-- uses: judged_forecast_responses
SELECT response_id, request_key, verdict FROM judged_forecast_responses
